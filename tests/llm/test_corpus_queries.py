"""Test the corpus reports on the exported tables against independent reference implementations."""

import hashlib
import html
import re
import zlib

import numpy as np
import pytest

from tests.builders import collect_row_counts
from tests.llm.corpus import ascii_words, counted
from tests.llm.test_sanitisation import PATTERNS, find_reference_spans
from tests.llm.test_simhash import compute_reference_groups
from tests.llm.test_warc import compute_payload_digest
from tests.sql_check import assert_matches_sql, fetch_rows
from varve.llm import queries, queries_sql


@pytest.fixture(scope="module")
def export(exports):
    return exports["medium"]


@pytest.fixture(scope="module")
def texts(export):
    return dict(fetch_rows(export, "SELECT doc_id, coalesce(text, '') FROM documents"))


@pytest.fixture(scope="module")
def pages(export):
    return dict(fetch_rows(export, "SELECT page_id, coalesce(html, '') FROM pages"))


def _fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize("name", ["nearest_embeddings", "benchmark_overlap"])
def test_report_matches_sql(spark, export, name):
    sql = getattr(queries_sql, name.upper())
    assert_matches_sql(getattr(queries, name)(spark, export), sql, export)


def test_main_texts_match_article_elements(spark, export, pages):
    def extract_article(page):
        parts = re.split(
            r"<[^>]*>?", page.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )

    assert collect_row_counts(
        queries.main_texts(spark, export), "page_id", "text", "n_chars"
    ) == counted(
        (page_id, extract_article(page), len(extract_article(page)))
        for page_id, page in pages.items()
    )


def test_quality_classifier_is_accurate_on_held_out_documents(spark, export, texts):
    labels = dict(fetch_rows(export, "SELECT doc_id, quality FROM labels"))
    rows = queries.quality_scores(spark, export).collect()
    assert counted(row[:2] for row in rows) == counted(
        (i, _fold(i, 4) == 2) for i in texts
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.9


def test_token_counts_and_packed_chunks_match_reference_tokenizer(
    spark, export, texts, library_ids
):
    ids_by_doc = {
        doc_id: np.array([*library_ids(text), 2], "<u4")
        for doc_id, text in texts.items()
    }
    assert collect_row_counts(queries.token_counts(spark, export)) == counted(
        (i, len(texts[i].encode()), len(ids) - 1, len(ids) - 1 > 2048)
        for i, ids in ids_by_doc.items()
    )
    chunks = queries.packed_sequences(spark, export).collect()
    assert counted(chunk[:5] for chunk in chunks) == counted(
        (
            doc_id,
            start,
            len(ids[start : start + 4096]),
            zlib.crc32(ids[start : start + 4096]),
            len(ids),
        )
        for doc_id, ids in ids_by_doc.items()
        for start in range(0, len(ids), 4096)
    )
    assert sum(map(len, ids_by_doc.values())) > 0.99 * 4096 * len(
        {chunk.sequence_id for chunk in chunks}
    )


def test_language_model_beats_unigram_baseline_on_held_out_documents(
    spark, export, texts
):
    rows = queries.language_model_scores(spark, export).collect()
    token_counts = {
        doc_id: len(ascii_words(text)) + 1 for doc_id, text in texts.items()
    }
    train_tokens = sum(
        count for doc_id, count in token_counts.items() if _fold(doc_id, 5) != 1
    )
    assert counted((*row[:3], row.train_tokens) for row in rows) == counted(
        (doc_id, _fold(doc_id, 5) == 1, count, train_tokens)
        for doc_id, count in token_counts.items()
    )
    assert all(row.held_out or row.n_known == row.n_tokens for row in rows)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_personal_data_spans_match_reference_patterns(spark, export, texts):
    rows = queries.personal_data(spark, export).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = [
            ":".join(map(str, span)) for span in find_reference_spans(texts[row.doc_id])
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert list(row[1:5]) == [
            sum(s.startswith(pii_type) for s in spans) for pii_type in PATTERNS
        ]
        assert [
            s for s in row.spans.split(",") if s and not s.startswith("term")
        ] == spans


def test_simhash_groups_match_all_pairs_reference(spark, export, texts):
    assert collect_row_counts(queries.simhash_groups(spark, export)) == counted(
        (doc_id, f"{simhash % 2**64:016x}", group)
        for doc_id, simhash, group in compute_reference_groups(texts.items())
    )


def test_archived_pages_round_trip(spark, export, pages):
    first_id_by_html = {
        page: page_id for page_id, page in sorted(pages.items(), reverse=True)
    }
    assert collect_row_counts(queries.archived_pages(spark, export)) == counted(
        (i, len(page.encode()), compute_payload_digest(page))
        + (
            ("response", None)
            if first_id_by_html[page] == i
            else ("revisit", first_id_by_html[page])
        )
        for i, page in pages.items()
    )
