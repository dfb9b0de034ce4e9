"""Tests for SimHash near-duplicate grouping, checked against brute-force pairwise comparison."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.builders import collect_row_counts
from tests.llm.corpus import (
    ascii_words,
    counted,
    make_docs_df,
    make_edge_case_rows,
    prose,
    make_df,
)
from varve.llm.components import find_component_roots
from varve.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
)


def simhash(text, shingle_words=3):
    words = ascii_words(text)
    starts = range(max(len(words) - shingle_words + 1, bool(words)))
    shingles = (
        " ".join(words[start : start + shingle_words]).encode() for start in starts
    )
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    set_bits = (bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes))
    return _to_signed_int64(sum(1 << bit for bit in set_bits))


def compute_reference_groups(rows, shingle_words=3, max_distance=2):
    fingerprints = [(doc_id, simhash(text, shingle_words)) for doc_id, text in rows]
    groups = {fingerprint: {fingerprint} for _, fingerprint in fingerprints}
    for left, right in _brute_force_close_pairs(groups, max_distance):
        groups |= dict.fromkeys(merged := groups[left] | groups[right], merged)
    return [
        (
            doc_id,
            fingerprint,
            min(
                {i for i, other in fingerprints if other in groups[fingerprint]}
                - {None},
                default=None,
            ),
        )
        for doc_id, fingerprint in fingerprints
    ]


def _to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def _brute_force_close_pairs(fingerprints, max_distance):
    pairs = combinations(sorted(fingerprints, reverse=True), 2)
    return {(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance}


def _make_corpus():
    words = prose(0, 2_000).split()
    sliding_windows = [
        " ".join(words[shift : shift + 1_500]) for shift in range(0, 200, 5)
    ]
    duplicates = [prose(1, 40), prose(1, 40).replace(" ", "\t ").replace("a", "A")]
    return make_edge_case_rows(
        [
            *sliding_windows,
            *duplicates,
            *(prose(s, 30) for s in range(2, 30)),
            prose(30, 50_000),
        ]
    )


@pytest.mark.parametrize(("shingle_words", "distance"), [(3, 2), (5, 4)])
def test_groups_match_brute_force(spark, shingle_words, distance):
    rows = [*_make_corpus(), (None, "A text whose only row has no id")]
    expected = compute_reference_groups(rows, shingle_words, distance)
    assert (
        len({fingerprint for _, fingerprint, _ in expected})
        > len({group for *_, group in expected}) + 5
    )
    groups_df = near_duplicate_groups(
        make_docs_df(spark, rows), shingle_words, distance
    )
    assert collect_row_counts(groups_df) == counted(expected)


def test_deduplication_keeps_one_row_per_group(spark):
    text, other_text = prose(0, 3_000), prose(1, 50)
    expected_rows = [(2, text), (2, other_text), (7, None), (None, "no id")]
    duplicate_rows = [
        (2, text),
        (3, f"{text} end"),
        (None, text),
        (8, ""),
        (9, " "),
        (None, "no id"),
    ]
    docs_df = make_docs_df(spark, duplicate_rows + expected_rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_row_counts(deduplicated_df, "doc_id", "text") == counted(
        expected_rows
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_docs_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("distance", "longest_list"), [(2, 1), (2, 40), (3, 40), (1, 512)]
)
def test_splitting_large_buckets_preserves_all_pairs(
    spark, folder, distance, longest_list
):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    fingerprints = {
        _to_signed_int64(
            rng.choice(centres)
            ^ sum(1 << bit for bit in rng.sample(range(64), num_flips))
        )
        for num_flips in rng.choices([0, 1, 2, 3, 32], k=900)
    }
    fingerprints_df = make_df(spark, zip(fingerprints), "fingerprint long").select(
        "fingerprint"
    )
    pairs_df = find_close_pairs(fingerprints_df, distance, folder, longest_list)
    assert set(collect_row_counts(pairs_df)) == _brute_force_close_pairs(
        fingerprints, distance
    )


def test_component_root_is_min_node_for_long_chains_and_large_stars(spark, folder):
    chain = random.Random(0).sample(range(300), 300)
    star = [(2_000, leaf) for leaf in range(1_000, 2_000)]
    edges = [(max(pair), min(pair)) for pair in [*pairwise(chain), *star, *star]]
    roots_df = find_component_roots(
        make_df(spark, edges, "node long, parent long"), folder
    )
    assert collect_row_counts(roots_df) == counted(
        [
            *((node, 0) for node in range(1, 300)),
            *((node, 1_000) for node in range(1_001, 2_001)),
        ]
    )
