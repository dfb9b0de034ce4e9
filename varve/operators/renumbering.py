"""Resolve chains of key changes. An update that changes a row's key leaves the old key live."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when, zeroifnull

from varve.operators.newest import get_latest_events
from varve.operators.skew import HotKeys, salted_join
from varve.sources.scratch import materialize, workspace


def resolve_final_keys(log: DataFrame, key: str, former_key: str) -> DataFrame:
    """Resolve each changed key, returning ``old_key``, ``final_key``, ``hop_count``, ``in_cycle``.

    A key's successor is the key of the latest event that references it in ``former_key``. Paths
    are resolved by pointer jumping: each iteration extends every unresolved path with the full
    path of the key it has reached, so a chain of n edges takes about log2(n) iterations. Each
    iteration resolves at least one path if any can be resolved, so the paths remaining after an
    iteration with no progress lead into cycles.
    """
    edges = get_latest_events(
        log.filter(col(key) != col(former_key)), [former_key]
    ).select(
        col(former_key).alias("old_key"),
        col(key).alias("reached"),
        lit(1).cast("long").alias("hops"),
        lit(True).alias("is_open"),
    )
    with workspace(log.sparkSession, "walks") as scratch:
        paths = materialize(edges, scratch)
        previous_count, unresolved_count = None, paths.count()
        while unresolved_count not in (0, previous_count):
            paths = materialize(_pointer_jump(paths, unresolved_count), scratch)
            previous_count, unresolved_count = (
                unresolved_count,
                paths.filter("is_open").count(),
            )

        is_resolved = ~col("is_open")
        return materialize(
            paths.select(
                "old_key",
                when(is_resolved, col("reached")).alias("final_key"),
                when(is_resolved, col("hops")).alias("hop_count"),
                col("is_open").alias("in_cycle"),
            )
        )


def _pointer_jump(paths: DataFrame, unresolved_count: int) -> DataFrame:
    unresolved_paths = paths.filter("is_open")
    successors = paths.select(
        col("old_key").alias("reached"),
        struct("reached", "hops", "is_open").alias("onward"),
    )
    hot_keys = HotKeys.find(unresolved_paths, ["reached"], row_count=unresolved_count)
    extended = salted_join(
        unresolved_paths, successors, ["reached"], "left", hot_keys
    ).select(
        "old_key",
        coalesce("onward.reached", "reached").alias("reached"),
        (col("hops") + zeroifnull("onward.hops")).alias("hops"),
        coalesce("onward.is_open", lit(False)).alias("is_open"),
    )
    return extended.unionByName(paths.filter(~col("is_open")))
