"""Exact top-k search by inner product, as a Voronoi kNN join (Lu et al., 2012).

Each vector is assigned to the cell of its nearest pivot. A cell's summary holds its radius and the
few vectors nearest to the pivot, which give each query a lower bound on its k-th best score.
A vector x at distance d from its pivot p scores at most ``dot(q, p) + |q| d``, so vectors too
close to their pivot to reach that bound are pruned. Queries are grouped by neighbouring cells, each
group receives only the candidate vectors for its queries, and the top k are computed per group.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from varve.llm.batches import (
    Batches,
    group_offsets,
    map_batches,
    positions_in_group,
    iter_run_bounds,
)
from varve.llm.columns import lookup_constant
from varve.sources.scratch import materialize, pin_lookup

_CELL_SCHEMA = "id long, vector binary, cell int, distance double"
_RESULT_SCHEMA = "query_id long, vec_id long, score long"
_MATRIX_ROWS = 256
_SAMPLE_PER_PIVOT = 8
# Relative tolerance on the bounds, so that floating-point rounding never prunes a true match.
_SLACK = 1e-9
_GREATEST_SCORE = 2**63 - 1


@dataclass(frozen=True)
class PartitionConfig:
    """Partitioning settings for the search. They never affect the result.

    At most ``max_pivots`` pivots are chosen from a sample eight times as large. Each task scores
    about ``group_queries`` queries against about ``slice_vectors`` vectors, even with skewed cells.
    """

    max_pivots: int = 1024
    group_queries: int = 4096
    slice_vectors: int = 16384


def quantise(vector: Column, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``, or null if that is not a finite 64-bit integer."""

    def quantise_component(component: Column) -> Column:
        product = component.cast("double") * scale
        return when(F.abs(product) < 2.0**63, floor(product))

    return transform(vector, quantise_component)


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    layout: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Return each query's top k as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. Self-matches by id are excluded, ties
    go to the smaller id, and a query with fewer than k candidates returns them all. Shorter vectors
    are zero-padded. Ids are deduplicated, keeping the smallest vector. Rows with a null id, vector
    or component are dropped. Scores are clamped to the 64-bit range.
    """
    spark = vectors.sparkSession
    queries = _prepare_vectors(queries)
    vectors = _prepare_vectors(vectors)
    n_vectors, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not n_vectors or k < 1:
        return _rank_top_k(spark.createDataFrame([], _RESULT_SCHEMA), k)
    n_pivots = min(layout.max_pivots, int(n_vectors**0.5))
    sample = (
        vectors.orderBy(xxhash64("id")).limit(_SAMPLE_PER_PIVOT * n_pivots).toArrow()
    )
    pivots = _order_by_nearest_neighbour(
        _farthest_point_sample(
            _to_padded_matrix(sample["vector"].combine_chunks(), width or 1), n_pivots
        )
    )

    queries = materialize(_assign_cells(queries, pivots))
    vectors = materialize(_assign_cells(vectors, pivots))
    cells = _Cells.of(vectors, pivots, k)
    queries = queries.withColumn("group", _query_group(queries, len(pivots), layout))
    routes = _routes(queries, cells, layout)

    candidates = vectors.join(routes, "cell").filter(
        col("distance") >= col("from_distance")
    )
    slice_id = pmod(xxhash64("id"), col("slices")).alias("slice")
    all_slice_ids = explode(sequence(lit(0), col("slices") - 1)).alias("slice")
    routed_queries = queries.join(
        pin_lookup(routes.select("group", "slices").distinct()), "group"
    )
    cogrouped = (
        routed_queries.select("group", all_slice_ids, "id", "vector")
        .groupBy("group", "slice")
        .cogroup(
            candidates.select("group", slice_id, "id", "vector").groupBy(
                "group", "slice"
            )
        )
    )
    matches = cogrouped.applyInArrow(
        lambda left, right: _top_k_in_slice(left, right, k), _RESULT_SCHEMA
    )
    return _rank_top_k(matches, k)


class _Cells(NamedTuple):
    """Voronoi cell summaries. ``witnesses`` holds up to ``k + 1`` nearest vectors per pivot."""

    pivots: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    witnesses: np.ndarray
    k: int

    @classmethod
    def of(cls, vectors: DataFrame, pivots: np.ndarray, k: int) -> "_Cells":
        sizes = np.zeros(len(pivots), np.int64)
        radii = np.full(len(pivots), -1.0)
        cell_stats = vectors.groupBy("cell").agg(F.count("*"), F.max("distance"))
        for cell, size, radius in cell_stats.collect():
            sizes[cell], radii[cell] = size, radius
        rank = row_number().over(Window.partitionBy("cell").orderBy("distance", "id"))
        nearest = vectors.withColumn("place", rank).filter(col("place") <= k + 1)
        return cls(
            pivots,
            sizes,
            radii,
            _unpack_vectors(nearest.select("vector").toArrow()["vector"]),
            k,
        )

    def needed_distances(self, queries: np.ndarray) -> np.ndarray:
        """Return, per query and cell, the pivot distance below which no vector is in the top k."""
        queries = queries.astype(float)
        witnesses = self.witnesses.astype(float)
        if len(witnesses) <= self.k:
            return np.zeros((len(queries), len(self.pivots)))
        # Use the (k + 1)-th best witness score, since one witness may be the query itself.
        min_score = np.partition(queries @ witnesses.T, -self.k - 1, axis=1)[
            :, [-self.k - 1]
        ]
        min_score = np.where(
            min_score > -_GREATEST_SCORE / 2,
            np.minimum(min_score, _GREATEST_SCORE),
            -np.inf,
        )
        norms = np.maximum(np.linalg.norm(queries, axis=1, keepdims=True), 1)
        scale = np.linalg.norm(self.pivots, axis=1).max() + self.radii.max()
        return np.maximum(
            (min_score - queries @ self.pivots.T) / norms - _SLACK * scale, 0
        )


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    vector = col("vector").cast("array<long>")
    valid_rows = rows.filter(
        col("vec_id").isNotNull() & forall(vector, lambda x: x.isNotNull())
    )
    by_id = valid_rows.groupBy(col("vec_id").cast("long").alias("id"))
    return materialize(by_id.agg(F.min(vector).alias("vector")))


def _farthest_point_sample(sample: np.ndarray, count: int) -> np.ndarray:
    """Repeatedly select the vector farthest from those already selected, to cover every cluster."""
    sample = sample.astype(float)
    sq_norms = (sample**2).sum(axis=1)
    min_sq_dists = np.full(len(sample), np.inf)
    selected = [0]
    while len(selected) < count:
        min_sq_dists = np.minimum(
            min_sq_dists,
            sq_norms + sq_norms[selected[-1]] - 2 * (sample @ sample[selected[-1]]),
        )
        selected.append(min_sq_dists.argmax())
    return sample[selected]


def _order_by_nearest_neighbour(pivots: np.ndarray) -> np.ndarray:
    """Deduplicate the pivots and order them greedily so that consecutive pivots are close."""
    ordered = np.unique(pivots, axis=0)
    for i in range(1, len(ordered)):
        nearest = i + np.linalg.norm(ordered[i:] - ordered[i - 1], axis=1).argmin()
        ordered[[i, nearest]] = ordered[[nearest, i]]
    return ordered


def _assign_cells(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    def assign_batches(batches: Batches) -> Batches:
        half_sq_norms = (pivots**2).sum(axis=1) / 2
        for batch in _slice_batches(batches):
            matrix = _to_padded_matrix(batch["vector"], pivots.shape[1])
            cell = (matrix @ pivots.T - half_sq_norms).argmax(axis=1)
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "vector": [vector.tobytes() for vector in matrix],
                    "cell": cell.astype(np.int32),
                    "distance": np.linalg.norm(matrix - pivots[cell], axis=1),
                }
            )

    return map_batches(rows, assign_batches, _CELL_SCHEMA)


def _query_group(queries: DataFrame, n_cells: int, layout: PartitionConfig) -> Column:
    """Bucket queries into evenly sized groups in cell order. A large cell spans several groups."""
    counts = dict(queries.groupBy("cell").count().collect())
    sizes = [counts.get(cell, 0) for cell in range(n_cells)]
    offset, size = (
        lookup_constant(table, col("cell")) for table in (group_offsets(sizes), sizes)
    )
    return floor((offset + pmod(xxhash64("id"), size)) / layout.group_queries)


def _routes(queries: DataFrame, cells: _Cells, layout: PartitionConfig) -> DataFrame:
    """Return ``from_distance`` and the group's ``slices`` per ``group`` and candidate ``cell``."""
    broadcast_cells = queries.sparkSession.sparkContext.broadcast(cells)

    def compute_bounds(batches: Batches) -> Batches:
        summaries = broadcast_cells.value
        for batch in _slice_batches(batches):
            distances = summaries.needed_distances(_unpack_vectors(batch["vector"]))
            groups = batch["group"].to_numpy()
            for start, stop in iter_run_bounds(groups):
                min_distances = distances[start:stop].min(axis=0)
                cell_ids = np.flatnonzero(min_distances <= summaries.radii)
                yield pa.record_batch(
                    {
                        "group": np.full(len(cell_ids), groups[start]),
                        "cell": cell_ids.astype(np.int32),
                        "size": summaries.sizes[cell_ids],
                        "from_distance": min_distances[cell_ids],
                    }
                )

    grouped = (
        queries.select("group", "vector")
        .repartition("group")
        .sortWithinPartitions("group")
    )
    bounds = map_batches(
        grouped, compute_bounds, "group long, cell int, size long, from_distance double"
    )
    min_distance = F.min("from_distance").alias("from_distance")
    routes = bounds.groupBy("group", "cell", "size").agg(min_distance)
    n_slices = ceil(
        F.sum("size").over(Window.partitionBy("group")) / layout.slice_vectors
    )
    return pin_lookup(routes.withColumn("slices", n_slices).drop("size"))


def _top_k_in_slice(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """Return the top k vectors in one slice for each query in one group."""
    matches = [np.empty((3, 0), np.int64)]
    if vectors.num_rows:
        vectors = vectors.sort_by("id")
        ids = vectors["id"].to_numpy()
        matrix = _unpack_vectors(vectors["vector"])
        for batch in _slice_batches(queries.to_batches()):
            query_ids = batch["id"].to_numpy()
            scores = _exact_products(_unpack_vectors(batch["vector"]), matrix)
            is_self_match = query_ids[:, None] == ids
            scores[is_self_match] = -_GREATEST_SCORE - 1
            effective_k = min(k, len(ids))
            kth_score = np.partition(scores, -effective_k, axis=1)[:, [-effective_k]]
            is_better = scores > kth_score
            is_tied = scores == kth_score
            max_ties = effective_k - is_better.sum(axis=1, keepdims=True)
            is_top_k = is_better | is_tied & (
                is_tied.cumsum(axis=1, dtype=np.int32) <= max_ties
            )
            row, column = np.nonzero(is_top_k & ~is_self_match)
            matches.append([query_ids[row], ids[column], scores[row, column]])
    return pa.table(
        list(np.concatenate(matches, axis=1)), ["query_id", "vec_id", "score"]
    )


def _exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products, clamped to the 64-bit range.

    Doubles multiply much faster than integers, and are exact as long as no sum reaches 2 ** 53.
    """
    upper_bound = (
        left.shape[1] * abs(left.astype(float)).max() * abs(right.astype(float)).max()
    )
    if upper_bound < 2**53:
        return (left.astype(float) @ right.astype(float).T).astype(np.int64)
    dtype = np.int64 if upper_bound < _GREATEST_SCORE / 2 else object
    products = left.astype(dtype) @ right.astype(dtype).T
    return products.clip(-_GREATEST_SCORE, _GREATEST_SCORE).astype(np.int64)


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _slice_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _MATRIX_ROWS):
            yield batch.slice(start, _MATRIX_ROWS)


def _to_padded_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert lists to matrix rows, zero-padded or truncated to ``width``.

    Truncation is safe because the extra components would only be multiplied by zeros.
    """
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), max(width, sizes.max())), np.int64)
    matrix[np.arange(len(sizes)).repeat(sizes), positions_in_group(sizes)] = (
        vectors.flatten().to_numpy()
    )
    return matrix[:, :width]


def _unpack_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(vectors.to_pylist()), np.int64).reshape(
        len(vectors), -1
    )
