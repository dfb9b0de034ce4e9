"""Restate stored snapshots to account for late-arriving files."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col

from varve.functions.events import FILENAME, SNAPSHOT_DATE, event_date
from varve.functions.file_names import extract_timestamp, stamp_time
from varve.functions.lake_paths import path_basename
from varve.operators.compare import corrections, find_missed_corrections
from varve.operators.frames import collect_distinct_values, union_by_name
from varve.operators.newest import get_first_row_per_key
from varve.operators.skew import repartition_for_sort, lookup_join
from varve.operators.snapshots import build_daily_snapshots
from varve.plans.ingest import ingest_run
from varve.sources.event_log import EventLog
from varve.sources.ledger import Ledger
from varve.sources.scans import with_sized_shuffle_partitions
from varve.sources.scratch import materialize, workspace
from varve.sources.snapshot_store import SnapshotStore
from varve.sources.staging import StagingZone
from varve.sources.zones import LogZone, SnapshotZone


def restate(
    staging: StagingZone,
    logs: LogZone,
    snapshots: SnapshotZone,
    table_path: str,
    keys: Sequence[str],
) -> DataFrame:
    """Rewrite the snapshot partitions of a keyed table that are affected by late-arriving files.

    This covers new files, which it also ingests, and files ingested since the last restatement
    whose changes are missing from a stored snapshot. Snapshots are written before the log, so a
    rerun completes an interrupted run.

    Returns one row per corrected date and key.
    """
    log = logs.table(table_path)
    store = snapshots.table(table_path)
    restatement_ledger = Ledger(store.location / "_restated")
    with (
        ingest_run(staging.table_listing(table_path), staging, logs) as run,
        workspace(log.spark, "late") as scratch_dir,
        log.exclusive_lock(),
        store.lock(),
    ):
        logged_events = log.read()
        dates = get_restatable_dates(log, store)
        late_events = repartition_for_sort(
            materialize(run.new_events(table_path, log), scratch_dir),
            log.partition_columns,
        )
        all_events = union_by_name([logged_events, late_events])
        corrections_df = corrections(logged_events, late_events, keys, dates)

        unchecked_files = materialize(
            restatement_ledger.unseen(
                _get_consumed_files(logs.ledger, table_path, dates), scratch_dir
            ),
            scratch_dir,
        )
        if file_dates := collect_distinct_values(unchecked_files, "day"):
            file_names = unchecked_files.select(
                col("file_path").alias(FILENAME)
            ).distinct()
            unchecked_events = lookup_join(
                logged_events.filter(event_date().isin(file_dates)),
                file_names,
                [FILENAME],
                "semi",
            )
            dates_to_check = [day for day in dates if day >= file_dates[0]]
            missed_corrections = find_missed_corrections(
                all_events,
                unchecked_events,
                store.read(dates_to_check),
                keys,
                dates_to_check,
            )
            corrections_df = get_first_row_per_key(
                corrections_df.unionByName(missed_corrections),
                [SNAPSHOT_DATE, *keys],
                [asc("old_seq")],
            )

        corrections_df = materialize(corrections_df)
        rebuild_dates(
            all_events,
            store,
            keys,
            collect_distinct_values(corrections_df, SNAPSHOT_DATE),
        )
        run.write(table_path, log, late_events)
        if file_dates:
            restatement_ledger.record(
                unchecked_files, unchecked_files.agg(F.max("modified_ms")).first()[0]
            )
    return corrections_df


def get_restatable_dates(log: EventLog, store: SnapshotStore) -> list[date]:
    """Return the snapshot dates that can still be fully rebuilt from the log."""
    start_date = log.first_rebuildable_date()
    return [day for day in store.attempted_dates() if day >= start_date]


def rebuild_dates(
    events: DataFrame, store: SnapshotStore, keys: Sequence[str], dates: Sequence[date]
) -> None:
    """Overwrite the snapshot for each given date by replaying the events up to that date."""
    if dates:
        store.write_dates(
            with_sized_shuffle_partitions(
                build_daily_snapshots(events, keys, dates), events
            ),
            dates,
            keys,
        )


def _get_consumed_files(
    ledger: Ledger, table_path: str, dates: Sequence[date]
) -> DataFrame:
    """Return a table's ledger entries up to the latest of ``dates``, with a ``day`` column."""
    file_date = stamp_time(extract_timestamp(path_basename(col("file_path")))).cast(
        "date"
    )
    entries = (
        ledger.read()
        .filter(col("table_path") == table_path)
        .withColumn("day", file_date)
    )
    return entries.filter(col("day") <= str(max(dates, default=date.min)))
