"""Skew-resistant window functions over each key's events.

A plain window sends all events of a key to the same task. Here a hot key's events are split into
ordered slices, and the window runs within each slice. Values that cross slice boundaries are
computed recursively from one summary row per slice and joined back. Other keys are not sliced and
avoid this overhead.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    expr,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from varve.functions.events import CHANGE_ORDER, POSITION_DIGITS, STAMP_LENGTH
from varve.operators.skew import HotKeys
from varve.sources.scratch import materialize
from varve.sources.storage import Location

# Events that share a sequence prefix are contiguous, so the prefix identifies a slice.
# Events are sliced into blocks of 10,000 positions per timestamp, and blocks are grouped by hour.
# The top-level window for a key therefore has only one row per hour of its history.
_SLICE_WIDTHS = {
    "_cdc_block": STAMP_LENGTH + POSITION_DIGITS - 4,
    "_cdc_hour": len("yyyyMMdd-HH"),
}

_KEY, _GROUP_HASH = "_cdc_key", "_cdc_group_hash"


@dataclass(frozen=True)
class WindowFeature(ABC):
    """A value computed for each event from other events with the same key."""

    value: Column

    @abstractmethod
    def within(self, name: str, window: WindowSpec) -> Column:
        """Compute the feature from the other rows in the window."""

    @abstractmethod
    def summary(self, name: str, sort_key: Column) -> Column:
        """Aggregate a whole slice into one summary value."""

    def combined(self, within_slice: str, cross_slice: str) -> Column:
        """Combine the result from the row's own slice with the result from other slices."""
        return coalesce(within_slice, cross_slice)


class PreviousNonNull(WindowFeature):
    """The most recent non-null value among the preceding events."""

    def within(self, name: str, window: WindowSpec) -> Column:
        return expr(f"lag({name}) IGNORE NULLS").over(window)

    def summary(self, name: str, sort_key: Column) -> Column:
        return max_by(name, when(isnotnull(name), sort_key))


class NextValue(WindowFeature):
    """The value of the next event. All values must be non-null."""

    def within(self, name: str, window: WindowSpec) -> Column:
        return lead(name).over(window)

    def summary(self, name: str, sort_key: Column) -> Column:
        return min_by(name, sort_key)


class PrecedingSum(WindowFeature):
    """The sum of the preceding events' values; 0 for the first event."""

    def within(self, name: str, window: WindowSpec) -> Column:
        return zeroifnull(
            F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    def summary(self, name: str, sort_key: Column) -> Column:
        return F.sum(name)

    def combined(self, within_slice: str, cross_slice: str) -> Column:
        return col(within_slice) + zeroifnull(cross_slice)


def with_window_features(
    events: DataFrame,
    hot_keys: HotKeys,
    features: Mapping[str, WindowFeature],
    order: Sequence[str] = CHANGE_ORDER,
    scratch: Location | None = None,
) -> DataFrame:
    """Deduplicate events and add one column per feature, partitioning by ``hot_keys.keys``.

    Rows with the same key and ``order`` values are duplicates. They are dropped in the window's
    own shuffle, except for those of hot keys, which can be arbitrarily many and are dropped first.
    The first ``order`` column must use the sequence format. Hot key events are read several times,
    so they are materialized in ``scratch``.
    """
    values = {name: feature.value for name, feature in features.items()}
    rows = hot_rows = events.withColumn(_KEY, struct(*hot_keys.keys))
    slices = list(_SLICE_WIDTHS) if hot_keys else []
    if hot_keys:
        prefixes = {
            name: substring(order[0], 1, _SLICE_WIDTHS[name]) for name in slices
        }
        hot_rows = materialize(
            rows.filter(hot_keys.matches()).distinct(), scratch
        ).withColumns(prefixes)
        cold_rows = rows.filter(~hot_keys.matches()).withColumns(
            dict.fromkeys(slices, lit(""))
        )
        rows = cold_rows.unionByName(hot_rows)
    rows = _drop_duplicate_events(
        _with_group_hash(rows, slices), order, slices
    ).withColumns(values)
    rows = _compute_sliced_windows(
        rows, hot_rows.withColumns(values), features, order, slices
    )
    return rows.drop(_GROUP_HASH, _KEY, *slices)


def _compute_sliced_windows(
    rows: DataFrame,
    hot_rows: DataFrame,
    features: Mapping[str, WindowFeature],
    order: Sequence[str],
    slices: Sequence[str],
) -> DataFrame:
    """Compute features in the finest slices, then merge cross-slice results from ``hot_rows``."""
    partition_columns = _get_partition_columns(slices)
    window = Window.partitionBy(*partition_columns).orderBy(*order)
    within_slice = rows.withColumns(
        {name: feature.within(name, window) for name, feature in features.items()}
    )
    if not slices:
        return within_slice
    finest, *coarser = slices
    summaries = hot_rows.groupBy(_KEY, *slices).agg(
        *(
            feature.summary(name, struct(*order)).alias(name)
            for name, feature in features.items()
        )
    )
    cross_slice = _compute_sliced_windows(
        _with_group_hash(summaries, coarser), summaries, features, [finest], coarser
    )
    cross_slice = _with_group_hash(cross_slice, slices).select(
        *partition_columns, struct(*features).alias("_cdc_outside")
    )
    results = {
        name: feature.combined(name, f"_cdc_outside.{name}")
        for name, feature in features.items()
    }
    return (
        within_slice.join(cross_slice, partition_columns, "left")
        .withColumns(results)
        .select(*rows.columns)
    )


def _drop_duplicate_events(
    rows: DataFrame, order: Sequence[str], slices: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*_get_partition_columns(slices)).orderBy(*order)
    is_new = reduce(or_, (~equal_null(name, lag(name).over(window)) for name in order))
    return (
        rows.withColumn("_cdc_is_new", is_new).filter("_cdc_is_new").drop("_cdc_is_new")
    )


def _get_partition_columns(slices: Sequence[str]) -> list[str]:
    """Return the window's partition columns, hash first to make sort comparisons cheaper."""
    return [_GROUP_HASH, _KEY, *slices[:1]]


def _with_group_hash(rows: DataFrame, slices: Sequence[str]) -> DataFrame:
    return rows.withColumn(_GROUP_HASH, xxhash64(_KEY, *slices[:1]))
