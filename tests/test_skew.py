"""Tests that hot keys are detected and distributed across tasks without changing results."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.builders import (
    KEYS,
    data_files,
    make_event,
    sort_by_change_order,
    make_log_df,
    get_physical_plan,
    random_events,
    collect_row_counts,
)
from varve.operators import skew
from varve.operators.renumbering import resolve_final_keys
from varve.operators.skew import HotKeys, lookup_join, salted_join
from varve.operators.timeline import (
    NextValue,
    PreviousNonNull,
    PrecedingSum,
    with_window_features,
)


@pytest.fixture
def skewed(spark, configure):
    """Return 300,000 events spanning one hour, a third of them with a null key.

    AQE and automatic broadcast joins are disabled to preserve the shuffle partitions.
    """
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    return spark.range(0, 300_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, null, string(id % 5000)) AS k",
        "format_string('20240307-08%02d00000%064d', id div 5000, id) AS cdc_file_seq",
        "'file' AS cdc_filename",
    )


def _max_partition_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def _hash_keys(spark, keys):
    keys_df = spark.createDataFrame([(key,) for key in keys], "k string")
    return [key_hash for (key_hash,) in keys_df.select(xxhash64("k")).collect()]


def test_detects_only_the_hot_key(spark, skewed):
    assert HotKeys.find(skewed, KEYS).hashes == _hash_keys(spark, [None])
    assert not HotKeys.find(skewed.dropna(), KEYS)


def test_window_features_split_hot_key_across_partitions(skewed):
    numbered_df = with_window_features(
        skewed, HotKeys.find(skewed, KEYS), {"n": PrecedingSum(lit(1))}
    )
    assert _max_partition_share(numbered_df.filter("n >= 0")) < 0.25
    row_number_stats = (
        numbered_df.filter("k IS NULL").agg(count_distinct("n"), F.max("n")).first()
    )
    assert tuple(row_number_stats) == (100_000, 99_999)


def test_salted_join_splits_hot_key_across_partitions(skewed):
    lookup_df = skewed.select("k").distinct().withColumn("found", lit(True))
    joined_df = salted_join(
        skewed, lookup_df, KEYS, "inner", HotKeys.find(skewed, KEYS)
    )
    assert _max_partition_share(joined_df) < 0.25
    assert joined_df.count() == 300_000


def test_append_uses_many_tasks_for_hot_partition_and_one_for_small_partition(
    skewed, log, configure
):
    configure("spark.sql.adaptive.enabled", True)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "512k")
    log.append(
        skewed.selectExpr(
            "*", "2024 cdc_year", "3 cdc_month", "if(k = '1', 8, 7) cdc_day"
        )
    )
    hot_day_files, small_day_files = (
        data_files(log.location / f"cdc_year=2024/cdc_month=3/cdc_day={n}")
        for n in "78"
    )
    assert len(hot_day_files) >= 4 and len(small_day_files) == 1


def test_lookup_is_broadcast_only_below_size_threshold(skewed, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 10_000)
    lookup_df = skewed.select("k").distinct()
    assert "Broadcast" in get_physical_plan(
        lookup_join(skewed, lookup_df.filter("k = '1'"), KEYS, "left_semi")
    )
    assert "Broadcast" not in get_physical_plan(
        lookup_join(skewed, lookup_df, KEYS, "left_semi")
    )


@pytest.mark.parametrize("hot_keys", [[], ["busy", None, "absent"]])
def test_window_features_match_sequential_reference(spark, hot_keys):
    events = random_events(0)
    features = {
        "last_odd": PreviousNonNull(when(col("v").isin("1", "3"), col("v"))),
        "next_file": NextValue(col("cdc_filename")),
        "total": PrecedingSum(col("v").cast("long")),
    }
    log_df = make_log_df(spark, events).dropna(subset="cdc_file_seq")
    features_df = with_window_features(
        log_df, HotKeys(KEYS, _hash_keys(spark, hot_keys)), features
    )

    expected = {}
    for key in {row[0] for row in events}:
        key_events = [
            (row[1], row[3]) for row in sort_by_change_order(events) if row[0] == key
        ]
        last_odd, total = None, 0
        for (value, file), (_, next_file) in zip(
            key_events, [*key_events[1:], (None, None)]
        ):
            expected[file, last_odd, next_file, total] = 1
            last_odd = value if value in "13" else last_odd
            total = total + int(value)
    assert collect_row_counts(features_df, "cdc_filename", *features) == expected
    assert hot_keys or get_physical_plan(features_df).count("Exchange") == 1


def test_resolve_final_keys_handles_long_chains_fan_in_and_cycles(spark):
    successors = {f"chain {n}": f"chain {n + 1}" for n in range(70)}
    successors |= {f"funnel {n}": "chain 3" for n in range(50)}
    successors |= {f"ring {n}": f"ring {(n + 1) % 5}" for n in range(5)}
    successors |= {"into ring": "ring 2", "before that": "into ring"}
    events = [
        make_event(new_key, "U", "2024-03-08 08:00", old_key)
        for old_key, new_key in successors.items()
    ]
    events += [make_event("overruled", "U", "2024-03-07 08:00", "chain 0")]
    events += [
        make_event(key, "U", "2024-03-09 08:00", "chain 1") for key in (None, "chain 1")
    ]
    random.Random(0).shuffle(events)

    def resolve_key(key):
        for hops in range(len(successors) + 1):
            if key not in successors:
                return key, hops, False
            key = successors[key]
        return None, None, True

    resolved_df = resolve_final_keys(make_log_df(spark, events), "k", former_key="v")
    assert collect_row_counts(resolved_df) == {
        (key, *resolve_key(key)): 1 for key in successors
    }
