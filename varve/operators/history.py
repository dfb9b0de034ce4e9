"""Change history views derived from a CDC log that contains only after-images."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    equal_null,
    isnotnull,
    isnull,
    lag,
    lit,
    stack,
    struct,
    when,
)

from varve.functions.events import (
    DELETE,
    EVENT_ID,
    INSERT,
    LAST_MODIFIED,
    OP,
    SEQUENCE,
    UPDATE,
    alias_conflicting_columns,
    event_date,
    event_time,
    has_op,
    is_live,
    has_sequence,
    source_columns,
)
from varve.operators.frames import fill_missing_dates
from varve.operators.newest import (
    deduplicate_events,
    get_latest_events,
    latest_event_where,
    select_sequenced_rows,
)
from varve.operators.skew import HotKeys
from varve.operators.timeline import (
    NextValue,
    PreviousNonNull,
    PrecedingSum,
    with_window_features,
)


def version_history(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build an SCD Type 2 history with one version per live event.

    Versions are numbered per key and are valid until the key's next event. Source columns whose
    names conflict with the history columns are prefixed with ``source-``.
    """
    columns = source_columns(log)
    events = select_sequenced_rows(log, [*columns, OP, LAST_MODIFIED])
    features = {
        "_cdc_until": NextValue(event_time()),
        "_cdc_earlier": PrecedingSum(is_live().cast("long")),
    }
    versions = with_window_features(events, HotKeys.find(log, keys), features).filter(
        is_live()
    )
    scd_exprs = {
        "version_no": col("_cdc_earlier") + 1,
        "valid_from": event_time(),
        "valid_to": col("_cdc_until"),
        "is_current": isnull("_cdc_until"),
    }
    scd_columns = (expr.alias(name) for name, expr in scd_exprs.items())
    return versions.select(
        *alias_conflicting_columns(list(scd_exprs), columns), *EVENT_ID, *scd_columns
    )


def column_changes(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the old and new value of each column that changed between consecutive live events."""
    columns = source_columns(log, but=keys) or keys
    events = select_sequenced_rows(log, [*keys, *columns, OP, LAST_MODIFIED])
    features = {"_cdc_old": PreviousNonNull(struct(OP, *columns))}
    updates = with_window_features(events, HotKeys.find(log, keys), features)
    updates = updates.filter(is_live() & is_live(f"_cdc_old.{OP}"))
    stack_args = (
        arg for name in columns for arg in (lit(name), f"_cdc_old.{name}", name)
    )
    stacked = stack(lit(len(columns)), *stack_args).alias(
        "column_name", "old_value", "new_value"
    )
    unpivoted = updates.select(*keys, *EVENT_ID, LAST_MODIFIED, stacked)
    return unpivoted.filter(~equal_null("old_value", "new_value"))


def net_changes_by_day(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the net change per key and day, as at most one insert, update or delete.

    Inserts and updates contain the new values; deletes contain the old values.
    """
    changes = _compute_daily_states(log, keys, source_columns(log)).filter(
        ~equal_null("old", "new")
    )
    net_op = when(isnull("old"), INSERT).when(isnull("new"), DELETE).otherwise(UPDATE)
    net_changes = changes.withColumns({"net_op": net_op, "row": coalesce("new", "old")})
    return net_changes.select("event_date", "net_op", "row.*")


def row_balance_by_day(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the table's opening, gained, lost and closing row counts for each day."""
    daily_counts = (
        _compute_daily_states(log, keys, keys)
        .groupBy("event_date")
        .agg(
            count_if(isnull("old") & isnotnull("new")).alias("gained_rows"),
            count_if(isnotnull("old") & isnull("new")).alias("lost_rows"),
        )
    )
    net_change = col("gained_rows") - col("lost_rows")
    closing_rows = F.sum(net_change).over(Window.orderBy("event_date"))
    return fill_missing_dates(daily_counts, [], "event_date").select(
        "event_date",
        (closing_rows - net_change).alias("opening_rows"),
        "gained_rows",
        "lost_rows",
        closing_rows.alias("closing_rows"),
    )


def hidden_rows(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys excluded from snapshots, with their last live values and the excluding event."""
    columns = source_columns(log, but=keys)
    per_key = (
        log.filter(has_sequence())
        .groupBy(*keys)
        .agg(
            latest_event_where(lit(True), [OP, LAST_MODIFIED]).alias("_cdc_last"),
            latest_event_where(is_live(), [*columns, SEQUENCE]).alias("_cdc_live"),
        )
    )
    last_op = f"_cdc_last.{OP}"
    return per_key.filter(~is_live(last_op)).select(
        *keys,
        *(f"_cdc_live.{name}" for name in columns),
        col(f"_cdc_live.{SEQUENCE}").alias("live_seq"),
        col(last_op).alias("hiding_op"),
        has_op(DELETE, last_op).alias("is_delete"),
        event_time(f"_cdc_last.{LAST_MODIFIED}").alias("hidden_at"),
    )


def compact_history_before(
    log: DataFrame, keys: Sequence[str], cutoff_date: date
) -> DataFrame:
    """Compact each key's history before ``cutoff_date`` to its latest event, keeping later events.

    Deletes are retained as tombstones so that they still supersede older, late-arriving changes.
    """
    compacted = get_latest_events(log.filter(event_date() < cutoff_date), keys)
    return compacted.unionByName(
        deduplicate_events(log.filter(event_date() >= cutoff_date))
    )


def find_keys_deleted_before(
    log: DataFrame, keys: Sequence[str], cutoff_date: date
) -> DataFrame:
    """Return keys whose latest event is a delete before ``cutoff_date``, with ``deleted_at``.

    Keys containing nulls are ignored.
    """
    latest_events = get_latest_events(log.dropna(subset=list(keys)), keys)
    deleted = latest_events.filter(has_op(DELETE) & (event_date() < cutoff_date))
    return deleted.select(*keys, event_time().alias("deleted_at"))


def _compute_daily_states(
    log: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each key's state before and after each day with events, or null if it has no row.

    The log is first reduced to one row per key and day, so the size of each window partition is
    bounded by the number of days.
    """
    daily_latest = get_latest_events(
        log.withColumn("_cdc_day", event_date()), [*keys, "_cdc_day"]
    )
    state = when(is_live(), struct(*columns))
    previous_state = lag(state).over(Window.partitionBy(*keys).orderBy("_cdc_day"))
    return daily_latest.select(
        col("_cdc_day").alias("event_date"),
        previous_state.alias("old"),
        state.alias("new"),
    )
