"""Tests for CSV dialect parsing and splitting large files into chunks."""

import csv
import random
from functools import partial
from io import StringIO

import pytest
from pyspark.sql.functions import array, col, lit, posexplode

from tests.builders import collect_row_counts, stage
from tests.sql_check import assert_matches_sql
from varve import LogZone, StagingZone, ingest
from varve.functions.csv_text import (
    split_csv_fields,
    split_csv_lines,
    field_at,
    header_names,
    record_count,
)
from varve.operators import staging_audit
from varve.queries.mill import ORDERS, LakeExport
from varve.queries.mill_sql import staged_log_sql
from varve.sources.registry import REGISTRY_COLUMNS

# All inputs are synthetic, including the malformed ones.
RECORDS = {
    'I,1,"a\nb"': [("I", "1", "a\nb")],
    'U,2,"say ""hi"" x"': [("U", "2", 'say "hi" x')],
    'U,3,"ends in a line feed\n"\nI,4,x': [
        ("U", "3", "ends in a line feed\n"),
        ("I", "4", "x"),
    ],
    'I,5,back\\slash\nI,6,"q\\"': [("I", "5", "back\\slash"), ("I", "6", "q\\")],
    'I,7,""\nI,8,': [("I", "7", None), ("I", "8", None)],
    "\r\n\nI, 9 ,x\r\n\r\n": [("I", " 9 ", "x")],
    'I\nI,1,2,3\n""\n,,': [
        ("I", None, None),
        ("I", "1", "2"),
        *[(None, None, None)] * 2,
    ],
    'I,5" pipe,a""b\nI,"""",\r': [("I", '5" pipe', 'a""b'), ("I", '"', "\r")],
    "#not a comment,\0,均码": [("#not a comment", "\0", "均码")],
    "": [],
}


def _parse_csv(spark, texts):
    files_df = spark.createDataFrame(list(enumerate(texts)), "file int, text string")
    lines_df = files_df.select(
        "file", posexplode(split_csv_lines(col("text"))).alias("line_no", "line")
    )
    records_df = lines_df.filter("line_no > 0").withColumn(
        "fields", split_csv_fields(col("line"))
    )
    values = array(*(field_at("fields", str(position)) for position in range(3)))
    parsed = [[] for _ in texts]
    for file_index, _, fields in (
        records_df.select("file", "line_no", values).sort("line_no").collect()
    ):
        parsed[file_index].append(tuple(fields))
    counts = files_df.sort("file").select(record_count(col("text"))).collect()
    assert [count for (count,) in counts] == list(map(len, parsed))
    return parsed


def _random_records(rng, count):
    tokens = ["a", "é", " ", ",", '"', '""', "\n", "\r\n", "\n\n", "\\", "x" * 40]
    return [
        tuple(
            "".join(rng.choices(tokens, k=rng.randrange(6))) or None for _ in range(3)
        )
        for _ in range(count)
    ]


def _to_csv_text(records, **dialect):
    buffer = StringIO()
    csv.writer(buffer, **dialect).writerows([("Op", "K", "V"), *records])
    return buffer.getvalue()


def test_dialect(spark):
    assert _parse_csv(spark, [f"Op,K,V\n{text}" for text in RECORDS]) == list(
        RECORDS.values()
    )


def test_round_trips_csv_module_output(spark):
    rng = random.Random(0)
    files = [_random_records(rng, rng.randrange(20)) for _ in range(200)]
    dialects = [{}, {"quoting": csv.QUOTE_ALL}, {"lineterminator": "\n"}]
    assert (
        _parse_csv(
            spark, [_to_csv_text(file, **rng.choice(dialects)) for file in files]
        )
        == files
    )


def test_multi_megabyte_field_does_not_overflow_stack(spark):
    record = ("I", '"\n,' * 1_000_000, "x" * 3_000_000)
    assert _parse_csv(spark, [_to_csv_text([record])]) == [[record]]


def test_header_names_lowercases_and_strips_quotes_and_bom(spark):
    texts = ['\N{ZERO WIDTH NO-BREAK SPACE}"Op",Order_No\r\nI,1', ""]
    names = spark.range(1).select(*(header_names(lit(text)) for text in texts)).first()
    assert list(names) == [["op", "order_no"], None]


@pytest.fixture
def splitting(spark, staging, configure):
    """Return a view of the staging zone that splits files into chunks of a few lines."""
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    return StagingZone(
        spark, staging.root.path, staging.recorded_as, whole_file_bytes=500
    )


def test_ingest_preserves_records_of_large_and_small_files(splitting, logs):
    rng = random.Random(1)
    multi_chunk_record = ("U", "k", '"a",\n\n' * 3_000)
    files = {
        "20240101-000000000.csv": _random_records(rng, 400),
        "20240102-000000000.csv": [multi_chunk_record, *_random_records(rng, 20)],
        "20240103-000000000.csv": [("I", "small", None)],
    }
    table = "db/a+b 5%/t"
    for (name, records), line_ending in zip(files.items(), ["\r\n", "\n", "\n"]):
        text = _to_csv_text(records, lineterminator=line_ending).removesuffix(
            line_ending
        )
        stage(splitting, f"{table}/{name}", text)

    ingest(splitting, logs)

    log_df = logs.table(table).read()
    assert collect_row_counts(
        log_df, "cdc_filename", "cdc_file_seq", "op", "k", "v"
    ) == {
        (f"store://staging/{table}/{name}", f"{name[:18]}{position:064d}", *record): 1
        for name, records in files.items()
        for position, record in enumerate(records)
    }


def test_chunked_ingest_of_edge_case_files_matches_sql(spark, splitting, logs, exports):
    files_df = LakeExport(spark, exports["awkward"]).staged_files()
    splitting.restore(files_df.filter(col("file_path").contains(ORDERS.path)))
    splitting.whole_file_bytes = 0

    ingest(splitting, logs)

    log_df = logs.table(ORDERS.path).read().select(*ORDERS.log_columns)
    assert_matches_sql(
        log_df, staged_log_sql(ORDERS.path, ORDERS.columns), exports["awkward"]
    )


def _make_malformed_texts(count):
    """Texts with stray, doubled and unclosed quotes, deliberately corrupted for the test."""
    rng = random.Random(2)
    tokens = ['"', '""', ",", ',"', "\n", "\n", "\r\n", "\r", "I", "é", "x" * 20]
    edge_cases = [
        'I,"open\n' + "I,1\n" * 200,
        'I,5" pipe\n' * 100,
        "\n" * 300 + "I,1",
        "",
    ]
    bodies = edge_cases + [
        "".join(rng.choices(tokens, k=rng.randrange(300))) for _ in range(count)
    ]
    return [rng.choice(["", "\n" * 200]) + f"Op,K,V\n{body}" for body in bodies]


@pytest.fixture
def both_ways(spark, staging):
    """Stage malformed files and return two zones: one reads them whole, one in minimum-size chunks."""
    texts = _make_malformed_texts(150)
    for file_index, text in enumerate([*texts, texts[1], '"Op,K\n' + "I,1\n" * 2_000]):
        stage(staging, f"db/s/t/20240101-000000{file_index:03d}.csv", text)
    stage(staging, "db/s/t/FULLLOAD-20240101-000000000-LOAD00000002.csv", texts[0])
    stage(staging, "db/s/t/_notes", "")
    return staging, StagingZone(
        spark, staging.root.path, staging.recorded_as, whole_file_bytes=0
    )


def test_chunked_and_whole_file_reads_produce_same_log(spark, both_ways, tmp_path):
    row_counts = []
    for zone in both_ways:
        logs = LogZone(spark, tmp_path / f"logs-{zone.whole_file_bytes}")
        ingest(zone, logs)
        row_counts.append(
            collect_row_counts(
                logs.table("db/s/t").read(), "k", "v", "op", "cdc_file_seq"
            )
        )
    assert row_counts[0] == row_counts[1]
    assert sum(row[0] == '5" pipe' for row in row_counts[1]) == 200


def test_chunked_and_whole_file_reads_produce_same_audit_results(spark, both_ways):
    registry_df = spark.createDataFrame([("t", "K", "db", "s")], list(REGISTRY_COLUMNS))
    whole_files_df, chunks_df = (zone.contents() for zone in both_ways)
    assert chunks_df.count() > 2 * whole_files_df.count()
    for audit in (
        staging_audit.find_problems,
        staging_audit.header_layouts,
        staging_audit.load_completeness,
        staging_audit.losses_by_overlap,
        staging_audit.resent_files,
        partial(staging_audit.key_coverage, registry=registry_df),
        partial(staging_audit.harm_of_resent_files, registry=registry_df),
    ):
        expected, actual = (
            sorted(map(repr, audit(df).collect())) for df in (whole_files_df, chunks_df)
        )
        assert actual == expected
