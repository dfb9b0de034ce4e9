"""Tests for reports, using small inputs with easily verified results."""

import hashlib
import random
from datetime import datetime

import pytest

from tests.builders import (
    KEYS,
    make_event,
    make_lineage,
    make_log_df,
    collect_row_counts,
)
from varve.functions.events import LOG_SCHEMA
from varve.operators import compare, history, log_audit, profiling, staging_audit
from varve.operators.frames import union_by_name
from varve.operators.manifest import parse_file_paths
from varve.operators.repair import repair_shifted_columns
from varve.queries.housekeeping import legacy_log_repair


@pytest.fixture
def manifest_of(spark):
    """Return a factory that builds a table's manifest from (file day, arrival day, text) tuples."""

    def make_manifest(*files, table="t"):
        rows = [
            (
                f"zone/{table}/202403{file_day:02d}-080000000.csv",
                datetime(2024, 3, arrival_day, 9),
                text,
                0,
            )
            for file_day, arrival_day, text in files
        ]
        schema = "file_path string, arrived_at timestamp_ntz, file_text string, first_record_no int"
        return parse_file_paths(spark.createDataFrame(rows, schema), "zone")

    return make_manifest


def test_resent_file_audit_reports_revived_lost_and_reverted_rows_for_keyed_tables(
    spark, manifest_of
):
    resent_csv = "Op,K,V\nI,revived,1\nD,lost,\nU,reverted,1\nU,unharmed,1\n"
    intervening_csv = "Op,K,V\nD,revived,\nI,lost,2\nU,reverted,2\n"
    files = (1, 1, resent_csv), (2, 2, intervening_csv), (3, 3, resent_csv)
    renamed_key_files = [(*days, text.replace("K", "Id")) for *days, text in files]
    manifest_df = union_by_name(
        [
            manifest_of(*files),
            manifest_of(*renamed_key_files, table="u"),
            manifest_of(*files, table="no key"),
        ]
    )
    schema = "table_name string, column_name string, db_name string, schema_name string"
    registry_df = spark.createDataFrame(
        [("t", "K", None, None), ("u", "ID", None, None)], schema
    )

    affected_df = staging_audit.harm_of_resent_files(manifest_df, registry_df)

    assert collect_row_counts(
        affected_df.selectExpr("table_path", "key[0] AS key", "harm")
    ) == {
        (table, f"{key}={impact}", impact): 1
        for table, key in (("t", "k"), ("u", "id"))
        for impact in ("revived", "lost", "reverted")
    }


def test_column_rename_is_detected_only_when_old_name_is_superseded(manifest_of):
    headers = [
        "K,Kilos,A",
        "K,Weight,A",
        "K,Mass,A",
        "K,Mass,B",
        "K,Mass,A",
        "K,Mass,A,Added",
    ]
    manifest_df = manifest_of(
        *((day, day, header) for day, header in enumerate(headers, start=1))
    )
    assert collect_row_counts(
        staging_audit.renamed_columns(manifest_df), "old_name", "new_name"
    ) == {
        ("kilos", "weight"): 1,
        ("weight", "mass"): 1,
    }


def test_counts_late_records_missed_by_each_overlap_window(manifest_of):
    manifest_df = manifest_of(
        (2, 1, "K\nearly"), (3, 3, "K\n1"), (4, 5, "K\n1\n2"), (5, 9, "K\n1")
    )
    losses_df = staging_audit.losses_by_overlap(manifest_df)
    missed_counts = sorted(
        collect_row_counts(losses_df, "overlap_days", "missed_records").elements()
    )
    assert missed_counts == [(0, 3), (1, 1), (2, 1), (3, 1), (4, 0)]


def test_key_variants_are_grouped_by_normalized_key(spark):
    keys = ["WO10", " wo010", "WO100", "WO1", "WO10 "]
    events = [
        make_event(key, "I", datetime(2024, 3, day))
        for day, key in enumerate(keys, start=1)
    ]
    events.append(make_event("WO10 ", "D", "2024-03-09"))
    variants_df = log_audit.key_variants(make_log_df(spark, events), KEYS)
    assert collect_row_counts(variants_df, "k", "is_newest") == {
        ("WO10", False): 1,
        (" wo010", True): 1,
    }


def test_infers_narrowest_type_that_fits_nearly_all_distinct_rows(spark):
    rows = [
        (str(n), str(n * 10**8), f"{n}.250", f"{n:03d}", "2024-02-29", None)
        for n in range(39)
    ]
    rows += [("n/a", "-1", "0.125", "007", "2023-02-29", None), ("deleted",) * 6]
    events = [
        (
            *row,
            "D" if row[-1] else "I",
            *make_lineage(datetime(2024, 3, 7), position, "a.csv"),
        )
        for position, row in enumerate(rows)
    ]
    source_schema = (
        "qty string, id string, price string, code string, due string, unused string, "
    )
    log_df = spark.createDataFrame(
        events + [events[-2]] * 9, source_schema + LOG_SCHEMA
    )
    inferred_types_df = profiling.infer_column_types({"t": log_df})
    assert set(
        collect_row_counts(
            inferred_types_df, "column_name", "suggested_type", "misfit_rows"
        )
    ) == {
        ("qty", "tinyint", 1),
        ("id", "bigint", 0),
        ("price", "decimal(4,2)", 1),
        ("code", "string", 0),
        ("due", "date", 1),
    }


def test_repairs_swapped_timestamp_and_remark_columns(spark):
    rng = random.Random(0)
    words = ["seam", "loose,", "OK", "size 12", "re-cut", "Hem.", "(twice)"]
    expected_rows = [
        (
            f"2024-03-07 08:{n % 60:02d}:00",
            " ".join(rng.choices(words, k=9)),
            "I",
            str(n // 20),
        )
        for n in range(400)
    ]
    input_rows = [
        (remark, checked_at, *rest) for checked_at, remark, *rest in expected_rows[:20]
    ] + expected_rows[20:]
    log_df = spark.createDataFrame(
        input_rows, ["checked_at", "remark", "op", "cdc_filename"]
    )
    assert collect_row_counts(
        repair_shifted_columns(log_df), *log_df.columns
    ) == dict.fromkeys(expected_rows, 1)


def test_legacy_log_repair_realigns_shifted_order_numbers(spark, exports):
    def count_misaligned(df):
        return df.filter("NOT contains(upper(order_no), 'WO')").count()

    legacy_df = spark.read.parquet(f"{exports['medium']}/legacy_order_log.parquet")
    repaired_df = legacy_log_repair(spark, exports["medium"])
    assert repaired_df.count() == legacy_df.count()
    assert (
        count_misaligned(repaired_df) <= 0.05 * count_misaligned(legacy_df)
        and count_misaligned(legacy_df) > 20
    )


def test_version_history_prefixes_source_columns_on_name_collision(spark):
    log_df = make_log_df(
        spark,
        [make_event("a", "I", "2024-03-07", "x"), make_event("a", "D", "2024-03-08")],
    )
    log_df = log_df.withColumnsRenamed({"k": "version_no", "v": "valid_to"})
    versions_df = history.version_history(log_df, ["version_no"])
    assert collect_row_counts(
        versions_df, "source-version_no", "source-valid_to", "version_no", "valid_to"
    ) == {("a", "x", 1, datetime(2024, 3, 8)): 1}


def test_checksums_can_be_computed_without_spark(spark):
    def compute_digest(text):
        return int(hashlib.md5(text.encode()).hexdigest()[:15], 16)

    df = spark.createDataFrame(
        [("均码", "a"), (None, "b"), ("", "c")], "v string, k string"
    )
    digest_sum = (
        compute_digest("1:a2:均码") + compute_digest("1:b-") + compute_digest("1:c0:")
    )
    assert collect_row_counts(
        compare.compute_bucket_checksums(df, KEYS, buckets=1)
    ) == {(0, 3, digest_sum % 16**15): 1}


def test_key_only_table_has_no_column_changes(spark):
    events = [
        make_event("a", "I", "2024-03-07", "x"),
        make_event("a", "U", "2024-03-08", "x"),
    ]
    log_df = make_log_df(spark, events)
    assert history.column_changes(log_df, ["k", "v"]).isEmpty()
    assert compare.diff_snapshots(
        log_df.filter("op = 'I'"), log_df, ["k", "v"]
    ).isEmpty()
