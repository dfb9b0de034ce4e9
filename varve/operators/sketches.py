"""Compact sketches of a log's keys that can be queried without rescanning the log."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    col,
    count,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    log2,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    unix_date,
    xxhash64,
)

from varve.functions import bloom
from varve.functions.events import event_date
from varve.operators.frames import Logs, union_logs
from varve.operators.skew import broadcast_if_small

# 2**14 HyperLogLog registers take 16 kB and give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# At most 4 keys per 64-bit word and 6 bits per key keep the false positive rate under 0.5%.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 6

# Filters under 2**10 words count as small. _BYTES_PER_WORD is a word's size in a hash table.
_SMALL_SCALES = 10
_BYTES_PER_WORD = 64

_MERGE_GROUPS = 256


def build_daily_key_sketches(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of changed keys per ``event_date``, skipping null keys."""
    sketch = hll_sketch_agg(xxhash64(*keys), _HLL_LG_CONFIG_K)
    by_date = log.dropna(subset=list(keys)).groupBy(event_date().alias("event_date"))
    return by_date.agg(sketch.alias("sketch"))


def estimate_distinct_keys(sketch: Column) -> Column:
    """Estimate the distinct keys in a sketch, such as ``hll_union_agg("sketch")`` over any days."""
    # The estimate of an unmerged sketch depends on insertion order. Merging the sketch with
    # itself makes the estimate depend only on the set of keys.
    return hll_sketch_estimate(hll_union(sketch, sketch))


def estimate_changed_keys(sketches: DataFrame) -> DataFrame:
    """Estimate the daily, trailing 7-day and cumulative distinct key counts for each date."""
    date_window = Window.orderBy(unix_date("event_date"))
    merged = hll_union_agg("sketch")
    return sketches.select(
        "event_date",
        estimate_distinct_keys(col("sketch")).alias("day_keys"),
        estimate_distinct_keys(merged.over(date_window.rangeBetween(-6, 0))).alias(
            "week_keys"
        ),
        estimate_distinct_keys(merged.over(date_window)).alias("total_keys"),
    )


def find_heavy_hitters(logs: Logs, key: str, min_share: float = 0.01) -> DataFrame:
    """Find the most frequent values of a column in each log, using frequent-item sketches.

    Every value with at least ``min_share`` of the rows is reported, and none with under half that.
    Only sketches are shuffled, and they are merged in two stages so no task receives them all.
    """
    # Tracking m items bounds the count error by 4/m of the rows, here a quarter of min_share.
    max_tracked = ceil(16 / min_share)
    top_k = ceil(2 / min_share)
    values = union_logs(logs, lambda log: log.select(col(key).alias("value")).dropna())
    partial_sketches = (
        values.withColumn("part", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("table_path", "part")
        .agg(
            expr(f"approx_top_k_accumulate(value, {max_tracked})").alias("sketch"),
            count("*").alias("rows"),
        )
    )
    merged = partial_sketches.groupBy("table_path").agg(
        expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    top_items = inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
    return merged.select(
        "table_path", top_items.alias(key, "approx_rows"), "total_rows"
    ).filter(col("approx_rows") >= 0.75 * min_share * col("total_rows"))


def build_daily_bloom_index(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a Bloom filter of each day's keys, using 2 to 4 bytes per key.

    Each filter has ``2**scale`` words and is stored as one row per word, so no task has to hold a
    whole filter, regardless of the day's volume.
    """
    hashes = log.dropna(subset=list(keys)).select(
        event_date().alias("event_date"), xxhash64(*keys).alias("hash")
    )
    num_words = greatest(approx_count_distinct("hash") / _KEYS_PER_WORD, lit(1))
    scales = hashes.groupBy("event_date").agg(
        F.ceil(log2(num_words)).cast("int").alias("scale")
    )
    # The broadcast side has one row per calendar day.
    return (
        hashes.join(broadcast(scales), "event_date")
        .groupBy("event_date", "scale", bloom.word_no("hash", "scale").alias("word_no"))
        .agg(bit_or(bloom.key_bitmask("hash", _BITS_PER_KEY)).alias("bits"))
    )


def find_candidate_days(index: DataFrame, probes: DataFrame) -> DataFrame:
    """Return the days that may contain each distinct probe, given as a row of key columns.

    There are no false negatives. Filters for low-volume days have so few words that a shuffle join
    would be heavily skewed, so small filters are sized and broadcast, and only the rest shuffled.
    """
    keys = probes.columns
    word_counts = dict(index.groupBy("scale").count().collect())
    small_scales = [scale for scale in word_counts if scale < _SMALL_SCALES]
    hashed = probes.dropna().distinct()
    hashed = hashed.select(struct(*keys).alias("probe"), xxhash64(*keys).alias("hash"))

    def join_filters(scales: list[int]) -> DataFrame:
        lookups = hashed.withColumn("scale", explode(lit(scales).cast("array<int>")))
        lookups = lookups.withColumn("word_no", bloom.word_no("hash", "scale"))
        size_bytes = _BYTES_PER_WORD * sum(map(word_counts.get, scales))
        filters = broadcast_if_small(
            index.filter(col("scale").isin(scales)), size_bytes
        )
        return lookups.join(filters, ["scale", "word_no"])

    hits = join_filters(small_scales).union(
        join_filters([scale for scale in word_counts if scale not in small_scales])
    )
    hits = hits.filter(
        bloom.might_contain("bits", bloom.key_bitmask("hash", _BITS_PER_KEY))
    )
    return hits.select("probe.*", "event_date")


def sample_by_key(
    log: DataFrame, keys: Sequence[str], fraction: float, seed: int = 0
) -> DataFrame:
    """Return all rows for a hash-based sample of keys that is consistent across tables."""
    normalized_hash = shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(2**53)
    return log.dropna(subset=list(keys)).filter(normalized_hash < fraction)
