"""Tests for the n-gram model, checked against a reference implementation, and its hash tables."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import get_physical_plan
from tests.llm.corpus import ascii_words, make_docs_df, make_edge_case_rows, prose
from varve.llm.hash_arrays import ShardedHashTable
from varve.llm.language_model import NgramModel, score_documents, train_model

BEGIN, END = 0, 1


class ReferenceKneserNeyModel:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney."""

    def __init__(self, texts, order):
        self.order = order
        ngrams = [ngram for text in texts for ngram in self.grams(text)]
        self.tokens = Counter(ngram[-1] for ngram in ngrams)
        self.followers = defaultdict(Counter)
        self.discounts = {}
        counts = Counter(ngrams)
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n = Counter(counts.values())
            self.discounts[length] = [0, 0.5, 1, 1.5]
            for k in (k for k in (1, 2, 3) if n[1] and n[k]):
                estimate = k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                if 0 < estimate < k:
                    self.discounts[length][k] = estimate
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        tokens = [*[BEGIN] * (self.order - 1), *ascii_words(text), END]
        return list(zip(*(tokens[shift:] for shift in range(self.order))))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.tokens) + 1)
        lower_order_prob = self.probability(ngram[1:])
        counts = self.followers.get(ngram[:-1])
        if not counts:
            return lower_order_prob
        discounts = self.discounts[len(ngram)]
        ngram_count = counts[ngram[-1]]
        discount_mass = sum(
            discounts[min(count, 3)] * n
            for count, n in Counter(counts.values()).items()
        )
        return (
            ngram_count
            - discounts[min(ngram_count, 3)]
            + discount_mass * lower_order_prob
        ) / counts.total()

    def row(self, text):
        counts = [self.tokens[ngram[-1]] for ngram in self.grams(text)]
        total = self.tokens.total() + 0.5 * (len(self.tokens) + 1)
        base_score = sum(math.log10((count + 0.5) / total) for count in counts)
        ngram_counts = Counter(self.grams(text))
        score = sum(
            n * math.log10(self.probability(ngram)) for ngram, n in ngram_counts.items()
        )
        return (
            len(counts),
            sum(map(bool, counts)),
            base_score,
            score,
            10 ** (-score / len(counts)),
        )


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_match_reference_model(spark, folder, order):
    train_rows = make_edge_case_rows(
        [*(prose(seed, 60) for seed in range(40)), "the same words " * 50_000]
    )
    rows = [*train_rows, *((100 + seed, prose(100 + seed, 60)) for seed in range(10))]
    train_model(make_docs_df(spark, train_rows), folder, order)

    scores = score_documents(
        make_docs_df(spark, rows), NgramModel.load(folder)
    ).collect()

    reference_model = ReferenceKneserNeyModel([text for _, text in train_rows], order)
    expected = [(doc_id, *reference_model.row(text)) for doc_id, text in rows]
    actual_sorted, expected_sorted = (
        sorted(results, key=lambda row: repr(row[:3])) for results in (scores, expected)
    )
    assert [row[:3] for row in actual_sorted] == [row[:3] for row in expected_sorted]
    assert [row[3:] for row in actual_sorted] == [
        pytest.approx(row[3:], rel=1e-9) for row in expected_sorted
    ]


def test_conditional_probabilities_sum_to_one(spark, folder):
    texts = [prose(seed, 80) for seed in range(30)]
    model = train_model(make_docs_df(spark, enumerate(texts)), folder)
    vocabulary = [
        *{word for text in texts for word in ascii_words(text)},
        "unknown",
        "",
    ]
    for context in (
        [],
        ascii_words(texts[0])[:1],
        ascii_words(texts[1])[5:7],
        ["never", "seen"],
    ):
        continuations = pa.array([" ".join([*context, word]) for word in vocabulary])
        probabilities, _, offsets = model.token_probabilities(continuations)
        assert probabilities[offsets[:-1] + len(context)].sum() == pytest.approx(1)


def test_learns_word_order_and_scores_without_shuffle(spark, folder):
    rng = np.random.default_rng(0)
    phrases = [prose(seed, 5) for seed in range(30)]
    *train_texts, held_out = (" ".join(rng.choice(phrases, 12)) for _ in range(60))
    permuted_text = " ".join(rng.permutation(held_out.split()))
    model = train_model(make_docs_df(spark, enumerate(train_texts)), folder)

    docs_df = spark.createDataFrame(
        [(0, held_out), (1, permuted_text)], "doc_id long, text string"
    )
    original, permuted = sorted(score_documents(docs_df, model).collect())
    assert original.score > original.base_score == pytest.approx(permuted.base_score)
    assert 10 * original.perplexity < permuted.perplexity
    assert "Exchange" not in get_physical_plan(score_documents(docs_df, model))


def test_model_trained_on_empty_corpus_has_only_unknown_token(spark, folder):
    model = train_model(make_docs_df(spark, []), folder)
    assert model.train_tokens == 0
    assert score_documents(make_docs_df(spark, [(1, "a b")]), model).collect() == [
        (1, 3, 0, 0, 0, 1)
    ]
    assert score_documents(make_docs_df(spark, []), model).collect() == []


@pytest.mark.parametrize("kept_bits", [32, 64])
def test_lookup_returns_stored_sums_and_zero_for_unknown_hashes(folder, kept_bits):
    rng = np.random.default_rng(1)
    known_hashes, unknown_hashes = rng.integers(0, 2**64, (2, 20_000), np.uint64)
    known_hashes[:2] = 0, 2**64 - 1
    counts = rng.integers(1, 700, (2, len(known_hashes)))
    table = ShardedHashTable(
        folder.qualified, 2, 2, kept_bits, filled_shards=[0, 1, 2, 3]
    )
    blocks = table.partial_sums(np.tile(known_hashes, 2), list(np.tile(counts, 2)))
    for shard in range(4):
        (sums,) = table.total_sums([blocks.slice(shard, 1)] * 3)
        table.write_shard(*sums)
        table.write_shard(*sums)

    assert (table.look_up(known_hashes) == 6 * counts).all()
    assert not table.look_up(unknown_hashes).any()
