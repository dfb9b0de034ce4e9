"""Tests that sequence packing keeps every token exactly once and adds little padding."""

from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.corpus import counted, make_docs_df, make_edge_case_rows, prose
from varve.llm import packing_plan
from varve.llm.packing import build_sequences, chunk_documents, assign_to_sequences
from varve.llm.packing_plan import exact_fit_combinations, plan_patterns, solve_repeats

END = 2


def _ids(buffer):
    return np.frombuffer(buffer, "<u4").tolist()


def _sequence_lengths(chunks):
    """Return each sequence's length, asserting that chunks and sequence IDs are contiguous."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    assert sorted(lengths) == list(range(len(lengths)))
    return lengths


def test_documents_round_trip_through_packed_sequences(
    spark, tokenizer_path, library_ids
):
    window = 96
    texts = [prose(seed, seed % 50) for seed in range(200)]
    rows = make_edge_case_rows(
        [*texts, prose(0, 20_000), "a " * (window - 1), "a " * window]
    )
    assigned_df = assign_to_sequences(
        chunk_documents(make_docs_df(spark, rows), tokenizer_path, END, window), window
    )
    chunks = assigned_df.collect()
    sequence_rows = build_sequences(assigned_df, window, pad_id=7).collect()
    sequences = {row.sequence_id: _ids(row.ids) for row in sequence_rows}

    documents = [(doc_id, [*library_ids(text), END]) for doc_id, text in rows]
    assert counted(
        (
            c.doc_id,
            c.doc_tokens,
            c.start,
            *sequences[c.sequence_id][c.offset : c.offset + c.length],
        )
        for c in chunks
    ) == counted(
        (doc_id, len(ids), start, *ids[start : start + window])
        for doc_id, ids in documents
        for start in range(0, len(ids), window)
    )
    for sequence_id, length in _sequence_lengths(chunks).items():
        assert length <= window
        assert sequences[sequence_id][length:] == [7] * (window - length) * (
            length.bit_count() != 1
        )


@pytest.mark.parametrize(("words", "size"), [(15, 16), (16, 96)])
def test_pads_sequence_unless_length_is_power_of_two(
    spark, tokenizer_path, words, size
):
    chunks_df = chunk_documents(
        make_docs_df(spark, [(1, "a " * words)]), tokenizer_path, END, 96
    )
    assert (
        len(_ids(build_sequences(assign_to_sequences(chunks_df, 96), 96).first().ids))
        == size
    )


def test_assigns_unique_slots_to_duplicate_chunks_with_skewed_lengths(spark):
    length = when(col("id") % 2 == 0, 5).otherwise(col("id") % 64 + 1).alias("length")
    conflicting_cols = (
        lit("extra").alias(name) for name in ("hash", "piece", "salt", "offset")
    )
    assigned_chunks = assign_to_sequences(
        spark.range(6_000).select(length, *conflicting_cols), 64
    ).collect()
    assert len(assigned_chunks) == 6_000
    assert max(_sequence_lengths(assigned_chunks).values()) == 64


def test_empty_input_returns_no_chunks(spark, tokenizer_path):
    assert (
        assign_to_sequences(
            chunk_documents(make_docs_df(spark, []), tokenizer_path, END)
        ).collect()
        == []
    )


@pytest.mark.parametrize("length", [None, 0, 65])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="does not suit"):
        assign_to_sequences(
            spark.range(1).select(lit(length).cast("long").alias("length")), 64
        )


def test_finds_all_exact_fit_combinations_of_observed_lengths():
    histogram = np.random.default_rng(0).integers(0, 3, 31)
    lengths = [0, *(np.flatnonzero(histogram[1:]) + 1)]
    expected = [
        combo for combo in combinations_with_replacement(lengths, 3) if sum(combo) == 30
    ]
    assert sorted(map(tuple, exact_fit_combinations(histogram).T)) == expected


def test_solver_satisfies_optimality_conditions(monkeypatch):
    monkeypatch.setattr(packing_plan, "_SOLVER_STEPS", 5_000)
    histogram = np.append(0, np.random.default_rng(1).integers(1, 100, 16))
    combinations = exact_fit_combinations(histogram)
    packing_matrix = np.array(
        [np.bincount(combo, minlength=17) for combo in combinations.T]
    ).T[1:]
    repeats = solve_repeats(combinations, histogram)

    gradient = packing_matrix.T @ (packing_matrix @ repeats - histogram[1:])
    assert repeats.min() >= 0 and gradient.min() > -0.01
    assert abs(gradient * repeats).max() < 0.1


@pytest.mark.parametrize(
    ("pieces", "most_padding"), [(3, 1), (5_000, 0.005), (10**10, 0.002)]
)
def test_plan_uses_each_chunk_exactly_once_at_any_scale(pieces, most_padding):
    lengths = np.arange(1, 1025)
    weights = np.exp(-((np.log(lengths) - 5) ** 2) / 2) / lengths
    histogram = np.append(
        0, np.random.default_rng(2).multinomial(pieces, weights / weights.sum())
    )

    packed_counts, num_sequences = Counter(), 0
    for pattern, repeats in plan_patterns(histogram):
        assert sum(pattern.elements()) <= 1024
        packed_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
        num_sequences += repeats
    assert [packed_counts[length] for length in range(1025)] == histogram.tolist()
    assert 1 - histogram[1:] @ lengths / (1024 * num_sequences) <= most_padding
