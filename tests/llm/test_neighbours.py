"""Tests for top-k inner product search, checked against brute-force scoring."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.builders import collect_row_counts
from tests.llm.corpus import counted, make_df
from varve.llm import neighbours
from varve.llm.neighbours import PartitionConfig, quantise, top_inner_products

SMALL_TASK_CONFIG = PartitionConfig(max_pivots=12, group_queries=8, slice_vectors=100)


def _clamped_inner_product(left, right):
    return max(1 - 2**63, min(sum(map(int.__mul__, left, right)), 2**63 - 1))


def _assert_matches_brute_force(
    spark, rows, k, config=PartitionConfig(), ignored=(), every=10
):
    def make_vectors_df(valid_rows):
        return make_df(
            spark, [*valid_rows, *ignored], "vec_id long, vector array<long>"
        )

    expected = []
    for query_id, query in rows[::every]:
        scores = [
            (-_clamped_inner_product(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    top_k_df = top_inner_products(
        make_vectors_df(rows[::every]), make_vectors_df(rows), k, config
    )
    assert collect_row_counts(top_k_df) == counted(expected)


@pytest.mark.parametrize("layout", [PartitionConfig(), SMALL_TASK_CONFIG])
def test_handles_varying_norms_ties_and_skew(spark, layout):
    rng = np.random.default_rng(0)
    vectors = rng.integers(-3, 4, (600, 5)) * rng.choice([0, 1, 1, 1, 9], (600, 1))
    vectors[rng.random(600) < 1 / 3] = [20, 20, -20, 0, 1]
    _assert_matches_brute_force(spark, list(enumerate(vectors.tolist())), 10, layout)


def test_prunes_routes_for_clustered_vectors(spark, monkeypatch):
    rng = np.random.default_rng(1)
    routes = []
    plan_routes = neighbours._routes
    vectors = 1_000 * np.eye(8, dtype=int)[rng.integers(0, 8, 1_600)]
    vectors += rng.integers(-20, 20, vectors.shape)

    def capture_routes(*args):
        routes.append(plan_routes(*args))
        return routes[0]

    monkeypatch.setattr(neighbours, "_routes", capture_routes)
    _assert_matches_brute_force(
        spark, list(enumerate(vectors.tolist())), 5, PartitionConfig(group_queries=10)
    )
    num_groups, num_cells = (
        len(set(column))
        for column in zip(*collect_row_counts(routes[0], "group", "cell"))
    )
    assert routes[0].count() < 0.3 * num_groups * num_cells


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [(-5, [1, 2, 3]), (0, []), (1, [4]), (2, [-1, -1, -1, 7])]
    ignored = [(None, [9]), (7, None), (8, [9, None]), (1, [4]), (1, [5])]
    _assert_matches_brute_force(spark, rows, 10, ignored=ignored, every=1)


@pytest.mark.parametrize("size", [2**29, 2**30, 2**40])
def test_scores_are_exact_beyond_double_precision(spark, size):
    rng = np.random.default_rng(2)
    vectors = size * rng.choice([-1, 0, 1, 1, 1], (80, 1)) + rng.integers(
        -2, 3, (80, 4)
    )
    _assert_matches_brute_force(
        spark, list(enumerate(vectors.tolist())), 3, SMALL_TASK_CONFIG
    )


@pytest.mark.parametrize("rows", [[], [(0, [1])]])
def test_returns_no_rows_without_candidates(spark, rows):
    _assert_matches_brute_force(spark, rows, 3)


def test_returns_no_rows_without_queries(spark):
    vectors_df = make_df(spark, [(1, [1]), (2, [2])], "vec_id long, vector array<long>")
    assert top_inner_products(vectors_df.limit(0), vectors_df, 3).collect() == []


def test_quantise_rounds_down_and_nulls_non_finite_or_overflowing_values(spark):
    values = lit([0.5, -0.0001, float("nan"), float("-inf"), 1e30, None])
    assert spark.range(1).select(quantise(values, 1024)).first()[0] == [
        512,
        -1,
        *[None] * 4,
    ]
