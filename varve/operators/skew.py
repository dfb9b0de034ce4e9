"""Detect hot keys and mitigate data skew with salting, repartitioning and broadcast joins."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from varve.operators.frames import null_safe_join, collect_value_counts

# A key is hot if it has at least half the rows of an average shuffle partition, so there are at
# most twice as many hot keys as partitions. Keys below this row count cannot overload a task.
MIN_HOT_ROWS = 25_000

MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# Deduplicating this many log rows takes a few hundred megabytes per task.
ROWS_PER_TASK = 250_000

# Sorting this many takes about the same memory. An excess of up to 50% is not worth a shuffle.
SORTED_ROWS_PER_TASK = 500_000
_TOLERATED_SHARE = 1.5

# Sampling this many rows of a key estimates its row count to within about 10%.
_ROWS_TO_SEE = 250

_FIXED_BYTES_PER_ROW = 64
_MAX_SALTS = 2_048
_SALT = "_cdc_salt"
_PLACE = "_cdc_place"


@dataclass(frozen=True)
class HotKeys:
    """The hashes of a table's most frequent keys.

    They only affect partitioning, so false positives and false negatives never change results.
    """

    keys: Sequence[str]
    hashes: Sequence[int]

    @classmethod
    def find(
        cls, rows: DataFrame, keys: Sequence[str], row_count: int | None = None
    ) -> "HotKeys":
        """Detect hot keys by estimating row counts from a sample of the key columns.

        The scan is skipped if ``row_count`` is known to be too small for any key to be hot.
        """
        if row_count is not None and row_count < MIN_HOT_ROWS:
            return cls(keys, ())
        max_hot_keys = 2 * get_shuffle_partitions(rows)
        fraction = min(_ROWS_TO_SEE / MIN_HOT_ROWS, 1.0)
        sampled = rows.sample(fraction, seed=0).select(xxhash64(*keys).alias("hash"))
        counts = (
            sampled.rollup("hash")
            .count()
            .filter(col("count") >= MIN_HOT_ROWS * fraction)
        )
        top_counts = dict(counts.orderBy(desc("count")).take(max_hot_keys + 1))
        total = top_counts.pop(None, 0)
        return cls(
            keys,
            sorted(
                key
                for key, count in top_counts.items()
                if count * max_hot_keys >= total
            ),
        )

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def matches(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return xxhash64(*self.keys).isin(*self.hashes)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(row_count: int) -> int:
    """Estimate the number of tasks needed to hold ``row_count`` log rows in memory."""
    return math.ceil(row_count / ROWS_PER_TASK)


def estimate_sort_task_count(row_count: int) -> int:
    """Estimate the number of tasks needed to sort ``row_count`` log rows in memory."""
    return math.ceil(row_count / SORTED_ROWS_PER_TASK)


def repartition_for_sort(rows: DataFrame, date_columns: Sequence[str]) -> DataFrame:
    """Ensure rows read from files are in partitions small enough to sort, for any file layout.

    A task reads a whole row group regardless of split size. Rows are therefore counted per
    partition, and all are range-partitioned if any partition is too large: small dates share a
    partition, and large ones are split by row position. Positions are stable across task retries.
    """
    partition_sizes = collect_value_counts(rows, spark_partition_id())
    if (
        max(partition_sizes.values(), default=0)
        <= SORTED_ROWS_PER_TASK * _TOLERATED_SHARE
    ):
        return rows
    indexed_rows = rows.withColumn(_PLACE, monotonically_increasing_id())
    num_partitions = estimate_sort_task_count(partition_sizes.total())
    return indexed_rows.repartitionByRange(num_partitions, *date_columns, _PLACE).drop(
        _PLACE
    )


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], min_partitions: int
) -> DataFrame:
    """Hash-partition rows by key into at least ``min_partitions``. No-op if one is enough.

    This replaces the shuffle of a downstream aggregation or window on the same keys. Adaptive
    query execution would size that shuffle by compressed bytes, which reflect neither the rows'
    in-memory size nor their downstream fan-out.
    """
    if min_partitions <= 1:
        return rows
    return rows.repartition(
        max(min_partitions, rows.sparkSession.sparkContext.defaultParallelism), *keys
    )


def broadcast_if_small(rows: DataFrame, size_bytes: int) -> DataFrame:
    """Hint a broadcast join if ``size_bytes`` is within the limit, otherwise a sort-merge join.

    The planner relies on compressed sizes, which greatly underestimate paths and sequences.
    """
    return rows.hint("broadcast" if size_bytes <= MAX_BROADCAST_BYTES else "merge")


def fits_broadcast(rows: DataFrame) -> bool:
    """Check a conservative size estimate against the broadcast limit. Triggers a Spark job."""
    row_bytes = 2 * octet_length(to_json(struct("*"))) + _FIXED_BYTES_PER_ROW
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join like :func:`salted_join`, for a lookup that is cheap to compute and usually small.

    A small lookup is broadcast, which avoids shuffling the facts or scanning them for hot keys.
    """
    if fits_broadcast(lookup):
        return null_safe_join(facts, broadcast(lookup), keys, how)
    return salted_join(
        facts, lookup.hint("merge"), keys, how, HotKeys.find(facts, keys)
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys: HotKeys,
) -> DataFrame:
    """Perform a null-safe many-to-one join, salting hot keys to avoid straggler tasks.

    A hot key's facts are spread over many tasks, and its lookup row is replicated to each one.
    The salt comes from the input partition ID rather than a random number, so a task retried after
    executor loss partitions its rows identically. ``hot_keys.keys`` must be a subset of ``keys``.
    """
    if not hot_keys:
        return null_safe_join(facts, lookup, keys, how)
    num_salts = when(
        hot_keys.matches(), min(get_shuffle_partitions(facts), _MAX_SALTS)
    ).otherwise(1)
    facts = facts.withColumn(_SALT, pmod(spark_partition_id(), num_salts))
    lookup = lookup.withColumn(_SALT, explode(sequence(lit(0), num_salts - 1)))
    return null_safe_join(facts, lookup, [*keys, _SALT], how).drop(_SALT)
