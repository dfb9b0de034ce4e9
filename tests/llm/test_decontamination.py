"""Test that winnowing finds exactly the same matches as a brute-force n-gram comparison."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.builders import get_physical_plan, collect_row_counts
from tests.llm.corpus import (
    ascii_words,
    counted,
    make_docs_df,
    make_edge_case_rows,
    prose,
    make_df,
)
from varve.llm import decontamination
from varve.llm.decontamination import contamination_report, drop_contaminated, winnow
from varve.sources import scratch

pytestmark = pytest.mark.usefixtures("built_ins_only")

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _make_benchmark_df(spark, items):
    return make_df(spark, items, "item_id long, text string")


def _expected_report(rows, items, window):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = ascii_words(text, WORD_PATTERN)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + window])].add(item_id)
    for doc_id, text in rows:
        words = ascii_words(text, WORD_PATTERN)
        matched_positions = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        yield doc_id, len(words), len(matched_positions), tuple(
            sorted(matched_positions)
        ), tuple(sorted(map(str, matched_ids)))


def _assert_matches_reference(spark, rows, items, window=10):
    report_df = contamination_report(
        make_docs_df(spark, rows), _make_benchmark_df(spark, items), window
    )
    assert counted(
        (
            *row[:3],
            tuple(pos for span in row.spans for pos in range(*span)),
            tuple(row.item_ids),
        )
        for row in report_df.collect()
    ) == counted(_expected_report(rows, items, window))


@pytest.mark.parametrize("broadcast_bytes", [0, scratch.BROADCAST_BYTES])
def test_finds_all_shared_ngrams_and_ignores_shorter_overlaps(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", broadcast_bytes)
    item = prose(0, 40)
    words = item.split()
    excerpts = [
        " ".join(words[start : start + size])
        for start in range(31)
        for size in (9, 10, 11)
    ]
    texts = [
        f"{prose(n, n % 3)} {excerpt} {prose(n, n % 2)}"
        for n, excerpt in enumerate(excerpts, 1)
    ]
    texts += [
        item.upper(),
        item.replace(" ", " -- "),
        f"{prose(99, 50_000)} {item} {item}",
    ]
    items = [(9, item), (9, item), (10, " ".join(words[20:])), (3, None), (4, "?!")]
    _assert_matches_reference(spark, make_edge_case_rows([item, *texts]), items)


def test_finds_ngram_at_any_offset_in_long_text(spark):
    item = prose(0, 10)
    texts = [
        f"{'filler ' * offset}{item}{' filler' * (offset % 2)}" for offset in range(600)
    ]
    _assert_matches_reference(spark, list(enumerate(texts)), [(1, item)])


def test_matches_short_and_null_id_items_in_full(spark):
    items = [
        (1, "ONE"),
        (2, "two, words"),
        (None, "école"),
        (3, prose(1, 7)),
        (4, "😀 𝒳 均码"),
    ]
    _assert_matches_reference(
        spark,
        make_edge_case_rows([prose(1, 30), prose(1, 6), "someone", "école"]),
        items,
    )


@pytest.mark.parametrize("window", [3, 6, 10])
def test_handles_hash_ties_with_two_word_vocabulary(spark, window):
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices("ab", [4, 1], k=rng.randrange(40))) for _ in range(150)
    ]
    items = [
        (0, "a " * 15),
        (1, "a b " * 8),
        *enumerate((t for t in texts[:8] if len(t) > 20), 2),
    ]
    _assert_matches_reference(
        spark, list(enumerate([*texts, "a " * 5_000])), items, window
    )


def test_winnowing_keeps_about_two_of_seven_hashes(spark):
    words = lit([f"w{i}" for i in range(1_000)])
    assert 240 < spark.range(1).select(F.size(winnow(words, 10))).first()[0] < 330


def test_large_benchmark_prefilters_before_shuffle(spark, monkeypatch, configure):
    plans = []

    def materialize_without_broadcast(df, folder=None):
        plans.append(get_physical_plan(df))
        return scratch.materialize(df, folder)

    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(decontamination, "pin_lookup", materialize_without_broadcast)
    docs = spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    contamination_report(docs, _make_benchmark_df(spark, [(1, prose(0, 20))]))

    *_, first_stage = plans[-1].partition("Range")[0].split("Exchange hashpartitioning")
    assert "BroadcastHashJoin [word_no" in first_stage and "slice(words" in first_stage


def test_drops_only_contaminated_rows(spark):
    item = prose(0, 12)
    clean_rows = [(1, prose(1, 50)), (1, prose(1, 50)), (None, None)]
    docs = make_docs_df(spark, [*clean_rows, (1, f"Quoted: {item}"), (None, item)])
    result_df = drop_contaminated(docs, _make_benchmark_df(spark, [(1, item)]))
    assert result_df.columns == docs.columns
    assert collect_row_counts(result_df, "doc_id", "text") == counted(clean_rows)


def test_handles_empty_benchmark_or_documents(spark):
    _assert_matches_reference(spark, make_edge_case_rows(["text"]), [])
    _assert_matches_reference(spark, [], [(1, prose(0, 20))])
