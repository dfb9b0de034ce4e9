"""Build table snapshots by replaying an event log."""

import math
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    greatest,
    lead,
    lit,
    struct,
    when,
    xxhash64,
)

from varve.functions.events import (
    CHANGE_ORDER,
    DELETE,
    EVENT_ID,
    LAST_MODIFIED,
    LOAD,
    OP,
    SNAPSHOT,
    SNAPSHOT_DATE,
    event_date,
    has_op,
    is_live,
    has_sequence,
    source_columns,
)
from varve.operators.frames import union_by_name, add_missing_columns
from varve.operators.newest import (
    get_first_row_per_key,
    latest_first_order,
    select_sequenced_rows,
)
from varve.operators.skew import repartition_by_keys

# Target number of daily snapshot rows that each task generates and sorts before writing.
DAILY_ROWS_PER_TASK = 1_000_000

_FROM_LOG = "_cdc_from_log"
_FROM, _UNTIL = "_cdc_from", "_cdc_until"

# When a stored row and a log row represent the same event, the log row takes precedence.
_REPLAY_ORDER = (*CHANGE_ORDER, _FROM_LOG)


def to_snapshot_rows(rows: DataFrame) -> DataFrame:
    """Keep the live rows and set their op to ``SNAPSHOT``."""
    return rows.filter(is_live()).withColumn(OP, lit(SNAPSHOT))


def replay_log(
    log: DataFrame, keys: Sequence[str], stored: DataFrame | None = None
) -> DataFrame:
    """Return a table's state after replaying a log, optionally on top of stored rows.

    With keys, the latest row per key is selected before deletes are filtered out, so a delete
    supersedes all older rows. Missing key columns are treated as null. Without keys, rows cannot
    be merged: every live row is kept and deletes have no effect.
    """
    rows = _union_with_stored(log, stored)
    if keys:
        events = add_missing_columns(rows, keys).filter(has_sequence())
        rows = get_first_row_per_key(
            events, keys, latest_first_order(_REPLAY_ORDER)
        ).select(*rows.columns)
    return to_snapshot_rows(rows.drop(_FROM_LOG))


def replay_log_deduplicated(
    log: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Replay a keyless log like :func:`replay_log`, deduplicating events already stored."""
    return replay_log(log.filter(is_live()), EVENT_ID, stored)


def apply_changes(
    changes: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Replay any table with an ``op`` column like :func:`replay_log`, sequenced by ``order``."""
    return to_snapshot_rows(
        get_first_row_per_key(changes, keys, latest_first_order(order))
    )


def get_state_as_of(log: DataFrame, keys: Sequence[str], as_of: datetime) -> DataFrame:
    """Return a table's state at a point in time. Later date partitions are pruned."""
    cutoff = as_of.isoformat(" ", "milliseconds")
    return replay_log(
        log.filter((event_date() <= as_of.date()) & (col(LAST_MODIFIED) <= cutoff)),
        keys,
    )


def get_latest_reload_time(log: DataFrame) -> str | None:
    """Return the event time of the latest full load, or None if there is none."""
    return (
        log.filter(has_sequence() & has_op(LOAD)).agg(F.max(LAST_MODIFIED)).first()[0]
    )


def filter_since_latest_reload(log: DataFrame) -> DataFrame:
    """Drop events before the latest full load, so keys absent from it are not carried over."""
    reload_time = get_latest_reload_time(log)
    if reload_time is None:
        return log
    reload_date = datetime.fromisoformat(reload_time).date()
    return log.filter(
        (event_date() >= reload_date) & (col(LAST_MODIFIED) >= reload_time)
    )


def get_latest_events_by_date(
    log: DataFrame,
    keys: Sequence[str],
    dates: Sequence[date],
    stored: DataFrame | None = None,
    min_partitions: int = 1,
) -> DataFrame:
    """Return the latest event per key as of each date, regardless of its op.

    The log is read once and reduced to one row per key and day, so each window partition has at
    most one row per day in the date range. Each row is then exploded into one row per
    ``cdc_snapshot_date`` until a newer row supersedes it. Stored rows are treated as prior state,
    valid from the first date. The explode runs on at least ``min_partitions`` partitions.
    """
    snapshot_dates = lit(sorted(dates)).cast("array<date>")
    start_date = array_min(snapshot_dates)
    end_date = array_max(snapshot_dates)
    rows = add_missing_columns(
        _union_with_stored(log.filter(event_date() <= end_date), stored), keys
    )
    rows = rows.filter(has_sequence()).withColumn(
        _FROM, greatest(start_date, when(col(_FROM_LOG), event_date()))
    )
    daily = get_first_row_per_key(
        rows, [*keys, _FROM], latest_first_order(_REPLAY_ORDER)
    )
    daily = repartition_by_keys(daily, keys, min_partitions)

    key_window = Window.partitionBy(*keys).orderBy(_FROM)
    if stored is not None:
        # A stored row may be newer than log events on subsequent days.
        sort_key = struct(*_REPLAY_ORDER)
        daily = daily.withColumn(
            "_cdc_leads", sort_key == F.max(sort_key).over(key_window)
        )
        daily = daily.filter("_cdc_leads").drop("_cdc_leads")
    intervals = daily.withColumn(
        _UNTIL, coalesce(date_sub(lead(_FROM).over(key_window), 1), end_date)
    )
    valid_dates = F.filter(
        snapshot_dates, lambda day: day.between(col(_FROM), col(_UNTIL))
    )
    return intervals.withColumn(SNAPSHOT_DATE, explode(valid_dates)).drop(
        _FROM, _UNTIL, _FROM_LOG
    )


def build_daily_snapshots(
    log: DataFrame,
    keys: Sequence[str],
    dates: Sequence[date],
    stored: DataFrame | None = None,
) -> DataFrame:
    """Build snapshots for many dates in one pass, equivalent to running :func:`replay_log` daily.

    Rows are exploded by date only after the final shuffle, so keys are counted up front to size
    the partitions for the exploded output. The estimate does not affect results.
    """
    rows = _union_with_stored(log, stored)
    rows_per_date = approx_count_distinct(xxhash64(*keys)) if keys else count("*")
    row_count = add_missing_columns(rows, keys).agg(rows_per_date).first()[0] * len(
        dates
    )
    min_partitions = math.ceil(row_count / DAILY_ROWS_PER_TASK)
    if keys:
        return to_snapshot_rows(
            get_latest_events_by_date(log, keys, dates, stored, min_partitions)
        )
    snapshot_dates = lit(sorted(dates)).cast("array<date>")
    valid_dates = F.filter(
        snapshot_dates, lambda day: ~col(_FROM_LOG) | (event_date() <= day)
    )
    rows = repartition_by_keys(to_snapshot_rows(rows), EVENT_ID, min_partitions)
    return rows.withColumn(SNAPSHOT_DATE, explode(valid_dates)).drop(_FROM_LOG)


def compute_net_rows(log: DataFrame) -> DataFrame:
    """Apply deletes to a keyless table by netting additions and deletions per distinct row."""
    columns = source_columns(log)
    counts = (
        select_sequenced_rows(log, [*columns, OP])
        .distinct()
        .groupBy(*columns)
        .agg(
            count_if(is_live()).alias("added_count"),
            count_if(has_op(DELETE)).alias("deleted_count"),
        )
    )
    net_count = col("added_count") - col("deleted_count")
    return counts.withColumn("net_count", net_count).filter(net_count > 0)


def _union_with_stored(log: DataFrame, stored: DataFrame | None) -> DataFrame:
    rows = log.withColumn(_FROM_LOG, lit(True))
    if stored is None:
        return rows
    return union_by_name(
        [stored.drop(SNAPSHOT_DATE).withColumn(_FROM_LOG, lit(False)), rows]
    )
