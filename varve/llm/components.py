"""Distributed connected components for graphs too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from varve.sources.scratch import materialize, pin_lookup
from varve.sources.storage import Location


def find_component_roots(edges: DataFrame, scratch: Location) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has the columns ``node`` and ``parent``, where ``parent`` is the smaller endpoint.
    Each iteration shortcuts the edge to a node's minimum parent to its grandparent, and moves every
    other edge to the minimum parents of its endpoints (Liu and Tarjan, 2019), halving long paths.
    Adjacency lists are never collected: each step needs only lookups and minima, which are
    partially aggregated before the shuffle.
    """
    edges = materialize(edges.select("node", "parent").distinct(), scratch)
    while True:
        min_parents = pin_lookup(
            edges.groupBy("node").agg(F.min("parent").alias("best")), scratch
        )
        joined = edges.join(min_parents, "node").join(
            min_parents.toDF("parent", "next"), "parent", "left"
        )
        src = when(col("parent") == col("best"), col("node")).otherwise(col("best"))
        dst = coalesce("next", "parent")
        updated_edges = joined.select(
            greatest(src, dst).alias("node"),
            least(src, dst).alias("parent"),
            ((src != col("node")) | (dst != col("parent"))).alias("has_moved"),
        ).filter(col("node") != col("parent"))
        deduplicated = updated_edges.groupBy("node", "parent").agg(
            F.max("has_moved").alias("has_moved")
        )
        edges = materialize(deduplicated, scratch)
        if edges.filter("has_moved").isEmpty():
            return edges.select("node", col("parent").alias("root"))
