"""Test the pipeline on a synthetic corpus that exercises every stage."""

import zlib

import numpy as np
import pytest

import corpus_pipeline
from tests.builders import collect_row_counts
from tests.llm.corpus import counted, make_edge_case_rows, prose, make_df
from varve.llm.packing import build_sequences

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = prose(-1, 30)
CLEAN_DOCS = {doc_id: prose(doc_id + 2, 100 + 20 * doc_id) for doc_id in range(60)}
SPAM_DOCS = {doc_id: "BUY!!! NOW$$$ " * doc_id for doc_id in range(60, 90)}
INJECTED_DOCS = {
    100: CLEAN_DOCS[5],
    101: CLEAN_DOCS[59].replace(" ", "  ", 1),
    102: f"{prose(102, 150)} {BENCHMARK_ITEM}",
    103: f"{prose(103, 150)} ann@example.com",
}


def _make_documents_df(spark, rows):
    return make_df(
        spark,
        [(i, t, None, None, t and len(t) or None) for i, t in rows],
        DOCUMENT_SCHEMA,
    )


@pytest.fixture(scope="module")
def export(spark, tmp_path_factory):
    export_dir = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, int(doc_id in CLEAN_DOCS)) for doc_id in CLEAN_DOCS | SPAM_DOCS]
    tables = {
        "documents": _make_documents_df(
            spark, (CLEAN_DOCS | SPAM_DOCS | INJECTED_DOCS).items()
        ),
        "labels": make_df(spark, labels, "doc_id long, quality int"),
        "benchmark": make_df(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(export_dir / f"{name}.parquet"))
    return str(export_dir)


def test_packed_output_reflects_all_stages(spark, export, library_ids):
    expected_docs = CLEAN_DOCS | {
        103: INJECTED_DOCS[103].replace("ann@example.com", "[EMAIL]")
    }
    assert collect_row_counts(
        corpus_pipeline.run(spark, export), "doc_id", "ids_crc32"
    ) == counted(
        (i, zlib.crc32(np.array([*library_ids(text), 2], "<u4")))
        for i, text in expected_docs.items()
    )


def test_pack_output_round_trips_through_build_sequences(spark, export, library_ids):
    texts = {1: CLEAN_DOCS[0], 2: CLEAN_DOCS[1], 3: prose(3, 5_000)}
    packed_df = corpus_pipeline.pack(
        spark, _make_documents_df(spark, texts.items()), export
    )
    sequence_rows = build_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequence_rows
    }
    actual_ids = {doc_id: [] for doc_id in texts}
    for chunk in packed_df.sort("start").collect():
        actual_ids[chunk.doc_id] += sequences[chunk.sequence_id][chunk.offset :][
            : chunk.length
        ]
    assert actual_ids == {
        doc_id: [*library_ids(text), 2] for doc_id, text in texts.items()
    }


def test_remove_personal_data_recomputes_n_chars(spark, export):
    docs = _make_documents_df(spark, [(1, "é 192.0.2.1"), (2, None)])
    sanitised_df = corpus_pipeline.remove_personal_data(spark, docs, export)
    assert collect_row_counts(sanitised_df, "text", "n_chars") == {
        ("é [IP]", 6): 1,
        (None, None): 1,
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_cases_and_empty_input(spark, export, name, stage):
    edge_case_rows = [
        (i and i + 1_000, text)
        for i, text in make_edge_case_rows([CLEAN_DOCS[0], prose(0, 50_000)])
    ]
    docs = _make_documents_df(
        spark, [*(CLEAN_DOCS | SPAM_DOCS).items(), *edge_case_rows]
    )
    result_df = stage(spark, docs, export)
    assert set(CLEAN_DOCS) <= {row.doc_id for row in result_df.collect()}
    assert name == "packing" or result_df.dtypes == docs.dtypes
    assert stage(spark, _make_documents_df(spark, []), export).collect() == []
