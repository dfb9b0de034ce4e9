"""Deduplication and latest-event selection. Per-key selections reduce rows before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from varve.functions.events import CHANGE_ORDER, EVENT_ID, SEQUENCE, has_sequence
from varve.operators.frames import align_columns, union_by_name
from varve.operators.skew import repartition_by_keys, estimate_task_count

_RANK = "_cdc_rank"
_SIDE = "_cdc_side"


def latest_first_order(columns: Sequence[str] = CHANGE_ORDER) -> list[Column]:
    """Return sort expressions that put the latest change first and nulls last."""
    return [desc(name) for name in columns]


def get_first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row per key according to ``order_by``. Null is treated as a regular key.

    Spark plans this rank filter as a group limit on both sides of the shuffle, so each input task
    emits at most one row per key, even for heavily skewed keys.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(_RANK, rank).filter(col(_RANK) == 1).drop(_RANK)


def get_latest_events(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest event per key regardless of op, ignoring rows without a sequence."""
    return get_first_row_per_key(log.filter(has_sequence()), keys, latest_first_order())


def get_latest_sequences(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's maximum sequence as ``last_seq``, the high-water mark for later changes."""
    return log.groupBy(*keys).agg(F.max(SEQUENCE).alias("last_seq"))


def latest_event_where(condition: Column, columns: Sequence[str]) -> Column:
    """Aggregate a group to a struct of its latest event matching ``condition``, or null if none."""
    return max_by(struct(*columns), when(condition, struct(*CHANGE_ORDER)))


def align_latest_events(
    keys: Sequence[str], columns: Sequence[str], **sides: DataFrame
) -> DataFrame:
    """Return one row per key with its latest event from each named side.

    Each side yields a struct of ``columns`` (null if the key is missing) and a row count named
    ``<side>_rows``. A single aggregation replaces a per-side reduction and a full outer join.
    """
    required_columns = list(dict.fromkeys([*keys, *columns, *CHANGE_ORDER]))
    events = union_by_name(
        align_columns(df, required_columns)
        .filter(has_sequence())
        .withColumn(_SIDE, lit(name))
        for name, df in sides.items()
    )
    side_filters = {name: col(_SIDE) == name for name in sides}
    return events.groupBy(*keys).agg(
        *(
            latest_event_where(condition, columns).alias(name)
            for name, condition in side_filters.items()
        ),
        *(
            count_if(condition).alias(f"{name}_rows")
            for name, condition in side_filters.items()
        ),
    )


def is_newer(side: str, other: str) -> Column:
    """Check that ``side`` has an event and that ``other`` has a strictly older one or none."""
    side_order, other_order = (
        struct(*(f"{name}.{field}" for field in CHANGE_ORDER)) for name in (side, other)
    )
    return isnotnull(side) & (isnull(other) | (side_order > other_order))


def select_sequenced_rows(log: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` and the event ID columns from rows that have a sequence."""
    return log.filter(has_sequence()).select(*dict.fromkeys([*columns, *EVENT_ID]))


def deduplicate_events(log: DataFrame) -> DataFrame:
    """Return the distinct rows that have a sequence."""
    return log.filter(has_sequence()).distinct()


def deduplicate_rows(log: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate log rows, including those without a sequence, and select ``columns``.

    File name and sequence identify a record, so unselected columns are shuffled only for the few
    rows without a sequence. The log is counted first to target a fixed number of rows per task.
    """
    fallback_key = when(~has_sequence(), struct(*log.columns)).alias("_cdc_content")
    projected = log.select(*dict.fromkeys([*columns, *EVENT_ID]), fallback_key)
    return (
        repartition_by_keys(
            projected, projected.columns, estimate_task_count(log.count())
        )
        .distinct()
        .select(*columns)
    )
