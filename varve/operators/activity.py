"""Change volume metrics for each table, by day, hour and key."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    grouping_id,
    hour,
    isnull,
    lag,
    lit,
    make_dt_interval,
    row_number,
    sequence,
    sqrt,
    try_divide,
    when,
)

from varve.functions.events import (
    DAY_COLUMNS,
    DELETE,
    FILENAME,
    INSERT,
    LAST_MODIFIED,
    LOAD,
    OP,
    UPDATE,
    event_date,
    event_hour,
    event_time,
    has_op,
    is_known_op,
    is_live,
)
from varve.operators.frames import Logs, fill_missing_dates, listed, union_logs
from varve.operators.newest import deduplicate_rows

HOURLY_SCHEMA = (
    "table_path string, hour_start timestamp_ntz, row_count bigint, live_rows bigint, "
    "delete_rows bigint, unknown_rows bigint, first_event_at timestamp_ntz, "
    "last_event_at timestamp_ntz"
)

_OP_BY_COUNT_COLUMN = {
    "load_rows": LOAD,
    "insert_rows": INSERT,
    "update_rows": UPDATE,
    "delete_rows": DELETE,
}


def count_changes_by_day(logs: Logs) -> DataFrame:
    """Count distinct rows by op and distinct files per log and day, filling gaps with zeros."""
    events = union_logs(
        logs, lambda log: deduplicate_rows(log, [OP, FILENAME, *DAY_COLUMNS])
    )
    predicates = {name: has_op(op) for name, op in _OP_BY_COUNT_COLUMN.items()}
    predicates["other_rows"] = isnull(OP) | ~col(OP).isin(*_OP_BY_COUNT_COLUMN.values())
    counts = events.groupBy("table_path", event_date().alias("event_date")).agg(
        *(count_if(predicate).alias(name) for name, predicate in predicates.items()),
        count_distinct(FILENAME).alias("file_count"),
    )
    return fill_missing_dates(counts, ["table_path"], "event_date")


def busiest_keys_by_day(
    log: DataFrame, keys: Sequence[str], top: int = 10
) -> DataFrame:
    """Return each day's top keys by distinct row count, with their share of the daily total."""
    counts = (
        deduplicate_rows(log, [*keys, *DAY_COLUMNS])
        .withColumn("event_date", event_date())
        .groupingSets([["event_date", *keys], ["event_date"]], "event_date", *keys)
        .agg(F.count("*").alias("change_count"), grouping_id().alias("_cdc_is_total"))
    )
    # The daily total ranks first, ahead of the keys. The rank filter is pushed down as a group
    # limit before the shuffle, so each day's window only sees the top rows from each task.
    rank_window = Window.partitionBy("event_date").orderBy(
        desc("_cdc_is_total"), desc("change_count"), *map(asc_nulls_last, keys)
    )
    ranked = counts.withColumn("key_rank", row_number().over(rank_window))
    ranked = ranked.filter(col("key_rank") <= top + 1)
    daily_total = F.max("change_count").over(Window.partitionBy("event_date"))
    return ranked.select(
        "event_date",
        (col("key_rank") - 1).alias("key_rank"),
        *keys,
        "change_count",
        (col("change_count") / daily_total).alias("day_share"),
    ).filter(col("key_rank") > 0)


def aggregate_hourly_activity(logs: Logs) -> DataFrame:
    """Compute row counts and first and last event times per log and hour. Supports streaming."""
    events = union_logs(logs, lambda log: log.select(OP, LAST_MODIFIED))
    return events.groupBy("table_path", event_hour().alias("hour_start")).agg(
        F.count("*").alias("row_count"),
        count_if(is_live()).alias("live_rows"),
        count_if(has_op(DELETE)).alias("delete_rows"),
        count_if(~is_known_op()).alias("unknown_rows"),
        F.min(event_time()).alias("first_event_at"),
        F.max(event_time()).alias("last_event_at"),
    )


def sessionize_activity(
    hourly_activity: DataFrame, outage_minutes: int = 60
) -> DataFrame:
    """Group :func:`aggregate_hourly_activity` rows into per-log sessions split by inactivity gaps.

    A gap of an hour or more cannot fall within one clock hour, so the hourly aggregates give
    exact session boundaries and no task has to sort an entire log.
    """
    if outage_minutes < 60:
        raise ValueError("hourly counts cannot show an outage shorter than 60 minutes")
    table_window = Window.partitionBy("table_path").orderBy("hour_start")
    gap = col("first_event_at") - lag("last_event_at").over(table_window)
    flagged = hourly_activity.withColumn(
        "resumes", gap >= make_dt_interval(mins=lit(outage_minutes))
    )
    return (
        flagged.withColumn("stretch", count_if("resumes").over(table_window))
        .groupBy("table_path", "stretch")
        .agg(
            F.min("first_event_at").alias("first_event_at"),
            F.max("last_event_at").alias("last_event_at"),
            F.sum("row_count").alias("row_count"),
        )
        .drop("stretch")
    )


def detect_volume_anomalies(
    logs: Logs,
    train_from: datetime,
    score_from: datetime,
    score_through: datetime,
    sigmas: int = 3,
) -> DataFrame:
    """Score each hourly change count against the log's baseline for that hour of the day.

    The baseline is computed from the hours between ``train_from`` and ``score_from``. Hours with
    no events count as 0 and full loads are excluded. Sums use exact integer arithmetic, so
    ``is_anomaly`` does not depend on floating-point summation order.
    """
    hourly_counts = _count_hourly_changes(logs, train_from, score_through)
    is_training = col("hour_start") < _timestamp_literal(score_from)
    hour_of_day_window = Window.partitionBy("table_path", hour("hour_start"))
    count = col("change_count").cast("decimal(18,0)")
    n, total, sum_squares = (
        F.sum(when(is_training, term)).over(hour_of_day_window)
        for term in (lit(1), count, count * count)
    )
    scored = hourly_counts.withColumns(
        {
            "n": n,
            "expected_count": try_divide(total.cast("double"), n),
            "spread": n * sum_squares - total * total,
            "deviation": n * count - total,
        }
    ).filter(~is_training)

    n = col("n")
    scaled_variance = col("spread")
    scaled_deviation = col("deviation")
    stddev = sqrt(try_divide(scaled_variance.cast("double"), n * (n - 1)))
    return scored.select(
        "table_path",
        "hour_start",
        "change_count",
        "expected_count",
        stddev.alias("count_stddev"),
        try_divide(col("change_count") - col("expected_count"), stddev).alias(
            "z_score"
        ),
        (
            scaled_deviation * scaled_deviation * (n - 1)
            > scaled_variance * n * sigmas**2
        ).alias("is_anomaly"),
    )


def _count_hourly_changes(logs: Logs, start: datetime, end: datetime) -> DataFrame:
    events = union_logs(
        logs,
        lambda log: deduplicate_rows(
            log.filter(event_date().between(start.date(), end.date()) & ~has_op(LOAD)),
            [LAST_MODIFIED],
        ),
    ).select("table_path", event_hour().alias("hour_start"), lit(1).alias("changes"))
    hours = sequence(
        _timestamp_literal(start), _timestamp_literal(end), expr("INTERVAL 1 HOUR")
    )
    hour_spine = listed(events.sparkSession, "table_path", list(logs)).select(
        "table_path", explode(hours).alias("hour_start"), lit(0).alias("changes")
    )
    return (
        events.filter(
            col("hour_start").between(
                _timestamp_literal(start), _timestamp_literal(end)
            )
        )
        .unionByName(hour_spine)
        .groupBy("table_path", "hour_start")
        .agg(F.sum("changes").alias("change_count"))
    )


def _timestamp_literal(timestamp: datetime) -> Column:
    return lit(timestamp.isoformat()).cast("timestamp_ntz")
