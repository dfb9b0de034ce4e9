"""Jobs that rewrite stored data in place: compaction, retention, erasure and retraction.

Streaming readers of a log see rewritten files as new files, so they must be able to handle
duplicates.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from varve.functions.events import CHANGE_ORDER, DAY_COLUMNS, FILENAME, event_date
from varve.operators.frames import (
    collect_distinct_values,
    union_by_name,
    add_missing_columns,
)
from varve.operators.history import compact_history_before, find_keys_deleted_before
from varve.operators.newest import select_sequenced_rows
from varve.operators.skew import fits_broadcast, lookup_join
from varve.plans.restate import rebuild_dates, get_restatable_dates
from varve.sources.dated_table import DatePartitionedTable
from varve.sources.event_log import EventLog
from varve.sources.leftovers import scrub_orphan_files
from varve.sources.scratch import materialize
from varve.sources.snapshot_store import SnapshotStore


def compact(log: EventLog) -> list[date]:
    """Compact log partitions into a few sorted, deduplicated files and return their dates.

    Partitions whose file list is unchanged since the last compaction are skipped, so the cost of
    a nightly run scales with the partitions that received new events.
    """
    with log.exclusive_lock():
        state_file = log.location / "_compacted.json"
        try:
            compacted_files = state_file.read_json()
        except ValueError:
            compacted_files = {}
        changed_dates = [
            day
            for day, names in log.file_names().items()
            if names != compacted_files.get(str(day))
        ]
        log.rewrite(log.read(changed_dates).distinct(), changed_dates, CHANGE_ORDER)
        state_file.write_json(
            {str(day): names for day, names in log.file_names().items()}
        )
    return changed_dates


def apply_retention(
    log: EventLog, keys: Sequence[str], cutoff_date: date
) -> list[date]:
    """Compact history before ``cutoff_date`` to one event per key, and drop non-event rows.

    Snapshots rebuilt for the day before the cutoff or any later date are unaffected. Only
    partitions that lose rows are rewritten. Returns their dates.
    """
    with log.exclusive_lock():
        events = _read_keyed_events(log, keys)
        event_ids = select_sequenced_rows(events, [*keys, *DAY_COLUMNS])
        retained_ids = compact_history_before(event_ids, keys, cutoff_date)
        weighted_df = union_by_name(
            df.select(event_date().alias("day"), lit(weight).alias("weight"))
            for df, weight in ((events, 1), (retained_ids, -1))
        )
        removed_counts = weighted_df.groupBy("day").agg(F.sum("weight").alias("lost"))
        affected_dates = collect_distinct_values(
            removed_counts.filter("lost > 0"), "day"
        )
        log.note_horizon(cutoff_date)
        if expired_dates := [day for day in affected_dates if day < cutoff_date]:
            is_rewritten = event_date().isin(expired_dates)
            log.remember_removed(event_ids.subtract(retained_ids).filter(is_rewritten))
        retained_events = compact_history_before(events, keys, cutoff_date)
        log.rewrite(
            retained_events.filter(event_date().isin(affected_dates)),
            affected_dates,
            CHANGE_ORDER,
        )
    return affected_dates


def purge_deleted_keys(
    log: EventLog, store: SnapshotStore, keys: Sequence[str], cutoff_date: date
) -> DataFrame:
    """Purge keys deleted before ``cutoff_date`` from the log and from every snapshot.

    Only partitions containing those keys are rewritten. The keys are also scrubbed from orphan
    files left by interrupted writes. The log is the only record of which keys to purge, so it is
    rewritten last, which lets a rerun complete an interrupted run.

    Returns the purged keys with ``deleted_at`` and the number of log and snapshot rows removed.
    """
    with log.exclusive_lock(), store.lock():
        log.require_whole()
        events = _read_keyed_events(log, keys)
        snapshots = add_missing_columns(store.read(), keys)
        deletions = materialize(find_keys_deleted_before(events, keys, cutoff_date))
        keys_to_delete = deletions.select(*keys)

        def filter_rows_to_purge(df: DataFrame) -> DataFrame:
            return lookup_join(df, keys_to_delete, keys, "left_semi")

        for table in (store, log):
            scrub_orphan_files(table, keys, filter_rows_to_purge)
        log.remember_removed(filter_rows_to_purge(events))
        removed_counts = {
            "snapshot_rows_removed": _erase_matching_rows(
                store, snapshots, keys_to_delete, order=keys
            ),
            "log_rows_removed": _erase_matching_rows(
                log, events, keys_to_delete, order=CHANGE_ORDER
            ),
        }
    count_dfs = (
        df.withColumnRenamed("_cdc_rows", name) for name, df in removed_counts.items()
    )
    sum_exprs = (zeroifnull(F.sum(name)).alias(name) for name in sorted(removed_counts))
    purged_by_key = union_by_name([deletions, *count_dfs]).groupBy(*keys)
    return purged_by_key.agg(F.max("deleted_at").alias("deleted_at"), *sum_exprs)


def retract_files(
    log: EventLog, store: SnapshotStore, keys: Sequence[str], files: DataFrame
) -> DataFrame:
    """Remove the given source files' records from a log, e.g. after an accidental redelivery.

    Files are identified by ``file_path``, and their records are never re-ingested. Snapshots from
    their earliest event date onward are rebuilt without them before the log is modified, so a
    rerun completes an interrupted run. Returns ``rows_removed`` per ``cdc_filename``.
    """
    file_names = materialize(files.select(col("file_path").alias(FILENAME)).distinct())
    with log.exclusive_lock(), store.lock():
        log.require_whole()
        events = log.read()
        retracted_events, retained_events = (
            lookup_join(events, file_names, [FILENAME], how) for how in ("semi", "anti")
        )
        start_date = retracted_events.agg(F.min(event_date())).first()[0] or date.max
        dates = [day for day in get_restatable_dates(log, store) if day >= start_date]
        rebuild_dates(retained_events, store, keys, dates)
        log.remember_removed(retracted_events)
        removed_counts = _erase_matching_rows(
            log, events, file_names, order=CHANGE_ORDER
        )
    return removed_counts.groupBy(FILENAME).agg(
        F.sum("_cdc_rows").alias("rows_removed")
    )


def _erase_matching_rows(
    table: DatePartitionedTable,
    df: DataFrame,
    keys_to_delete: DataFrame,
    order: Sequence[str],
) -> DataFrame:
    """Rewrite affected partitions without the matching rows and return counts by key and date."""
    join_keys = keys_to_delete.columns
    partition_date = table.row_date()
    matched_df = lookup_join(df, keys_to_delete, join_keys, "left_semi")
    by_key_and_date = matched_df.groupBy(*join_keys, partition_date.alias("_cdc_day"))
    removed_counts = materialize(by_key_and_date.agg(count("*").alias("_cdc_rows")))
    if dates := collect_distinct_values(removed_counts, "_cdc_day"):
        retained_df = lookup_join(
            df.filter(partition_date.isin(dates)),
            keys_to_delete,
            join_keys,
            "left_anti",
        )
        table.rewrite(
            retained_df, dates, order, gathered=fits_broadcast(keys_to_delete)
        )
    return removed_counts


def _read_keyed_events(log: EventLog, keys: Sequence[str]) -> DataFrame:
    """Read the full log and validate the key columns.

    An incorrect key would merge distinct rows, and these jobs are irreversible.
    """
    events = log.read()
    if not keys or (log.has_data() and not set(keys) <= set(events.columns)):
        raise ValueError(f"{list(keys)} is not a key made of columns of {log.location}")
    return add_missing_columns(events, keys)
