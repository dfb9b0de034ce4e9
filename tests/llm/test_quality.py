"""Tests for the quality classifier's gradients, attention weights and held-out accuracy."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import collect_row_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    counted,
    make_docs_df,
    make_edge_case_rows,
    prose,
    make_df,
)
from varve.llm import quality
from varve.llm.attention import GatedAttention
from varve.llm.passages import PASSAGE_WORDS, split_passages
from varve.llm.quality import filter_by_quality, score_quality, train_classifier


def _make_labels_df(spark, rows):
    return make_df(spark, rows, "doc_id long, label int")


def _make_text_with_spam(seed, words_before, words_after):
    """Return prose containing a block of synthetic spam."""
    spam = " ".join(
        f"{word.upper()}!!!" for word in prose(seed, 2 * PASSAGE_WORDS).split()
    )
    return f"{prose(seed + 1, words_before)} {spam} {prose(seed + 2, words_after)}"


def _make_examples(doc_ids):
    rng = random.Random(doc_ids[0])
    for doc_id in doc_ids:
        words_before = rng.randrange(600)
        words_after = rng.randrange(600)
        clean_text = prose(doc_id, words_before + words_after + 2 * PASSAGE_WORDS)
        yield doc_id, (
            clean_text
            if doc_id % 2
            else _make_text_with_spam(doc_id, words_before, words_after)
        )


@pytest.fixture(scope="module")
def model(spark):
    doc_ids = range(200)
    labels = [
        *((i, i % 2) for i in doc_ids),
        (None, 0),
        (1, None),
        (3, 7),
        (999, 0),
        (5, 1),
    ]
    return train_classifier(
        make_docs_df(spark, _make_examples(doc_ids)), _make_labels_df(spark, labels)
    )


def test_classifies_held_out_documents(spark, model):
    scores = score_quality(
        make_docs_df(spark, _make_examples(range(1_000, 1_200))), model
    ).collect()
    assert np.mean([(score >= 0.7) == doc_id % 2 for doc_id, score in scores]) >= 0.98


def test_attention_focuses_on_spam_at_end_of_long_text(model):
    result = model.forward(
        split_passages(pa.array([_make_text_with_spam(0, 30 * PASSAGE_WORDS, 0)]))
    )
    assert result.weights[-2:].sum() > 0.5
    assert result.scores[0] < 0.5


def test_learns_word_features_when_surface_features_are_uninformative(spark):
    def make_keyword_examples(doc_ids):
        keywords = ["casino jackpot bonus", "lemmas theorem proof"]
        return [
            (i, f"{prose(i, i % 150)} {keywords[i % 2]} {prose(-i, 100)}")
            for i in doc_ids
        ]

    labels_df = _make_labels_df(spark, [(i, i % 2) for i in range(300)])
    model = train_classifier(
        make_docs_df(spark, make_keyword_examples(range(300))), labels_df
    )
    scores = score_quality(
        make_docs_df(spark, make_keyword_examples(range(1_000, 1_200))), model
    ).collect()
    assert np.mean([(score >= 0.7) == doc_id % 2 for doc_id, score in scores]) >= 0.95


def test_score_depends_only_on_text(spark, model):
    rows = make_edge_case_rows([prose(0, 80), prose(1, 200_000), "x" * 5_000_000])
    unbatched_scores = [
        model.forward(split_passages(pa.array([text or ""]))).scores[0]
        for _, text in rows
    ]
    scores = score_quality(make_docs_df(spark, rows), model).collect()
    assert counted((i, round(score, 6)) for i, score in scores) == counted(
        (i, round(score, 6)) for (i, _), score in zip(rows, unbatched_scores)
    )
    assert all(0 <= score <= 1 for _, score in scores)


def test_filter_drops_low_quality_rows_and_preserves_columns(spark, model):
    clean_rows = [(1, prose(1, 500)), (1, prose(1, 500)), (None, prose(2, 500))]
    docs_df = make_docs_df(spark, [*clean_rows, (1, _make_text_with_spam(3, 100, 100))])
    filtered_df = filter_by_quality(docs_df, model, 0.7)
    assert filtered_df.columns == docs_df.columns
    assert collect_row_counts(filtered_df, "doc_id", "text") == counted(clean_rows)


def test_all_scores_are_one_without_valid_labels(spark):
    docs_df = make_docs_df(spark, make_edge_case_rows())
    model = train_classifier(docs_df, _make_labels_df(spark, [(0, None)]))
    assert set(collect_row_counts(score_quality(docs_df, model), "score")) == {(1.0,)}
    assert score_quality(make_docs_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("documents", "text_bytes", "taken"), [(7, 999, 7), (99, 52, 5)]
)
def test_training_sample_respects_document_and_byte_limits(
    spark, monkeypatch, documents, text_bytes, taken
):
    monkeypatch.setattr(quality, "fit", lambda passages, labels: len(labels))
    docs_df = make_docs_df(spark, [(i, "ten  bytes") for i in range(30)] * 2)
    labels_df = _make_labels_df(spark, [(i, 1) for i in range(30)])
    assert train_classifier(docs_df, labels_df, documents, text_bytes) == taken


def test_features_are_independent_of_other_texts_in_batch():
    texts = [*EDGE_CASE_TEXTS[1:], "a a", "a a a", "", prose(0, 200), ""]
    batch = split_passages(pa.array(texts))
    assert batch.passages_per_text.tolist() == [1] * (len(texts) - 2) + [4, 1]
    for index, text in enumerate(texts):
        assert all(
            map(
                np.array_equal,
                batch.of_texts([index]),
                split_passages(pa.array([text])),
            )
        )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    model = GatedAttention(
        *(rng.normal(0, 0.3, w.shape) for w in GatedAttention.untrained())
    )
    passages = split_passages(
        pa.array(["", _make_text_with_spam(0, 9, 9), prose(1, 300)])
    )
    labels = np.array([1, 0, 1])

    def compute_loss(perturbed_model):
        scores = perturbed_model.forward(passages).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in model.gradient(passages, labels)._asdict().items():
        step = rng.normal(0, 1e-6, gradient.shape)
        model_plus, model_minus = (
            model._replace(**{name: getattr(model, name) + s}) for s in (step, -step)
        )
        assert compute_loss(model_plus) - compute_loss(model_minus) == pytest.approx(
            2 * (gradient * step).sum(), rel=1e-4
        )
