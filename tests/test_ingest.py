"""Tests for exactly-once ingestion of staged files into the event logs."""

import os
import time
from pathlib import Path
from unittest import mock

import pytest

from tests.builders import (
    read_column_by_file,
    data_files,
    make_event,
    make_log_df,
    get_physical_plan,
    collect_row_counts,
    stage,
    stopping_in,
)
from varve import ingest
from varve.operators import skew
from varve.plans.backlog import backlog_of
from varve.plans.ingest import IngestReport, ingest_listed
from varve.sources.event_log import EventLog
from varve.sources.ledger import Ledger
from varve.sources.scratch import materialize
from varve.sources.staged_files import StagedFiles, StagedFilesChangedError

FIRST = "db/s/t/20240101-080000000.csv"
SECOND = "db/s/t/20240102-080000000.csv"


def _make_insert_csv(*keys):
    return "Op,K\n" + "".join(f"I,{key}\n" for key in keys)


def _keys(log):
    return sorted(key for (key,) in collect_row_counts(log.read(), "k").elements())


def test_adds_lineage_and_maps_columns_by_file_header(staging, logs, log):
    full_load_path = "db/s/t/FULLLOAD-20240310-023000007-LOAD00000002.csv"
    stage(staging, full_load_path, "K,V,Op\n1,loaded,D\n")
    stage(staging, FIRST, "v,OP,k,Extra\nx,U,1,e\ny,D,2\n")

    assert ingest(staging, logs) == IngestReport({"db/s/t": 2}, 0)

    root = staging.recorded_as
    expected = [
        (
            None,
            *make_event(
                "1",
                "L",
                "2024-03-10 02:30:00.007",
                "loaded",
                0,
                f"{root}/{full_load_path}",
            ),
        ),
        ("e", *make_event("1", "U", "2024-01-01 08:00", "x", 0, f"{root}/{FIRST}")),
        (None, *make_event("2", "D", "2024-01-01 08:00", "y", 1, f"{root}/{FIRST}")),
    ]
    columns = ["extra", *make_log_df(staging.spark, []).columns]
    assert collect_row_counts(log.read(), *columns) == dict.fromkeys(expected, 1)
    assert {str(Path(path).parent) for path in data_files(log.location)} == {
        "cdc_year=2024/cdc_month=1/cdc_day=1",
        "cdc_year=2024/cdc_month=3/cdc_day=10",
    }


def test_reruns_ingest_only_new_files_and_keep_staged_files(staging, logs, log):
    invalid_paths = [
        "db/s/t/20241301-000000000.csv",
        "db/s/t/LOAD00000001.csv",
        "notes.csv",
    ]
    staged_files = [stage(staging, path, "Junk\n1\n") for path in invalid_paths]
    staged_files.append(stage(staging, FIRST, _make_insert_csv("a")))
    assert ingest(staging, logs) == IngestReport({"db/s/t": 1}, 3)
    assert collect_row_counts(logs.ledger.quarantined(), "file_path") == {
        (f"store://staging/{path}",): 1 for path in invalid_paths
    }
    files_before = data_files(log.location)

    assert ingest(staging, logs) == IngestReport({}, 0)
    stage(staging, SECOND, "Op,K,Added\nI,b,new\n")
    assert ingest(staging, logs) == IngestReport({"db/s/t": 1}, 0)

    assert collect_row_counts(log.read(), "k", "added") == {
        ("a", None): 1,
        ("b", "new"): 1,
    }
    assert "junk" not in log.read().columns
    assert files_before.items() < data_files(log.location).items()
    assert all(file.exists() for file in staged_files)


def test_crash_before_ledger_write_does_not_duplicate_records(staging, logs, log):
    stage(staging, FIRST, _make_insert_csv("a", "a"))
    with stopping_in(Ledger, "record"):
        ingest(staging, logs)
    assert ingest(staging, logs).consumed_files == {"db/s/t": 1}
    assert _keys(log) == ["a", "a"]


@pytest.mark.parametrize("broadcast_bytes", [0, skew.MAX_BROADCAST_BYTES])
def test_completes_partially_ingested_file(
    staging, logs, log, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    stage(staging, FIRST, _make_insert_csv("a", "b", "c"))
    existing_event = make_event(
        "b", "I", "2024-01-01 08:00", None, 1, f"store://staging/{FIRST}"
    )
    log.append(make_log_df(staging.spark, [existing_event, existing_event]))
    ingest(staging, logs)
    assert _keys(log) == ["a", "b", "b", "c"]


def test_orphan_task_output_from_killed_append_is_not_committed(staging, logs, log):
    task_dir = Path(log.location.path, "_temporary/0/task_202401010000_0001_m_000000")
    orphan_df = make_log_df(staging.spark, [make_event("a", "I", "2024-01-01 08:00")])
    orphan_df.write.partitionBy(*log.partition_columns).parquet(str(task_dir))
    assert logs.table_paths() == []

    stage(staging, FIRST, _make_insert_csv("a"))
    ingest(staging, logs)
    assert _keys(log) == ["a"]


def test_table_failure_does_not_block_other_tables(staging, logs):
    for table in ("db/a/t", "db/b/t"):
        stage(staging, f"{table}/20240101-080000000.csv", _make_insert_csv(table))
    with stopping_in(EventLog, "append", after_calls=1):
        ingest(staging, logs, tables_at_once=1)
    assert ingest(staging, logs).consumed_files == {"db/b/t": 1}
    assert [_keys(logs.table(path)) for path in logs.table_paths()] == [
        ["db/a/t"],
        ["db/b/t"],
    ]


def test_file_arriving_mid_run_is_deferred_to_next_run(staging, logs, log):
    first_file = stage(staging, FIRST, _make_insert_csv("a"))
    listing_df = materialize(staging.listing())
    os.utime(
        stage(staging, SECOND, _make_insert_csv("b")),
        ns=(0, first_file.stat().st_mtime_ns),
    )

    ingest_listed(listing_df, staging, logs)
    assert _keys(log) == ["a"]
    ingest(staging, logs)
    assert _keys(log) == ["a", "b"]


def test_file_modified_after_listing_raises(staging):
    file = stage(staging, FIRST, _make_insert_csv("a"))
    stage(staging, SECOND, "\n")
    with backlog_of(staging, staging.listing()) as backlog:
        assert backlog.events("db/s/t").count() == 1
        os.utime(file, (0, time.time() + 60))
        with pytest.raises(Exception, match=StagedFilesChangedError.__name__):
            backlog.events("db/s/t").count()


def test_file_growth_after_listing_fails_table_before_any_write(staging, logs, log):
    stage(staging, FIRST, _make_insert_csv("a"))
    listing_df = materialize(staging.listing())
    stage(staging, FIRST, _make_insert_csv("a", "b"))
    with pytest.raises(ExceptionGroup) as exc_info:
        ingest_listed(listing_df, staging, logs)
    assert exc_info.group_contains(StagedFilesChangedError)
    assert logs.ledger.read().isEmpty() and log.read_between_appends().isEmpty()


def test_handles_empty_files_and_spark_hidden_paths(staging, logs):
    for table in ("db/s/_audit", "db/.trial/t"):
        stage(staging, f"{table}/20240101-080000000.csv", _make_insert_csv(table))
    edge_case_files = {
        FIRST: "",
        "db/s/t/empty.csv": "",
        "db/s/t/_bad.csv": "K\n1",
        "db/s/t/.bad": "K\n1",
    }
    for path, text in edge_case_files.items():
        stage(staging, path, text)

    ingest(staging, logs)

    assert [_keys(logs.table(p)) for p in logs.table_paths()] == [
        ["db/.trial/t"],
        ["db/s/_audit"],
    ]
    assert collect_row_counts(logs.ledger.read(), "status") == {
        ("consumed",): 3,
        ("quarantined",): 3,
    }
    assert ingest(staging, logs) == IngestReport({}, 0)


def test_opens_only_backlog_files_and_reads_content_once(staging, logs, tmp_path):
    for file_index in range(1_000):
        stage(
            staging,
            f"db/s/t/20231231-080000{file_index:03d}.csv",
            _make_insert_csv(file_index),
        )
    ingest(staging, logs)
    os.utime(stage(staging, FIRST, _make_insert_csv("with an old time")), (0, 0))
    stage(staging, SECOND, _make_insert_csv("b"))
    trace_path = tmp_path / "opened.txt"

    class TracedFiles(StagedFiles):
        def _open(self, file_path):
            with trace_path.open("a") as trace_file:
                trace_file.write(f"{file_path}\n")
            return super()._open(file_path)

    with mock.patch("varve.sources.staging.StagedFiles", TracedFiles):
        ingest(staging, logs)
    header_and_content_opens = 2 * [
        f"store://staging/{path}" for path in (FIRST, SECOND)
    ]
    assert sorted(trace_path.read_text().split()) == sorted(header_and_content_opens)


def test_handles_settle_delay_file_growth_and_old_mtimes(staging, logs, log):
    def stage_and_ingest(path, text, days_ago):
        os.utime(stage(staging, path, text), (0, time.time() - days_ago * 86_400))
        return ingest(staging, logs, settle_seconds=3_600).consumed_files

    assert stage_and_ingest(FIRST, _make_insert_csv("a"), days_ago=0) == {}
    assert stage_and_ingest(FIRST, _make_insert_csv("a"), days_ago=5) == {"db/s/t": 1}
    assert stage_and_ingest(FIRST, _make_insert_csv("a", "b"), days_ago=1) == {
        "db/s/t": 1
    }
    assert stage_and_ingest(SECOND, _make_insert_csv("c"), days_ago=9) == {"db/s/t": 1}
    assert _keys(log) == ["a", "b", "c"]

    recent_files_df = staging.listing().filter(f"endswith(file_path, '{FIRST}')")
    assert logs.ledger.unseen(recent_files_df).isEmpty()
    assert (
        sum(
            "_ledger" in path
            for path in logs.ledger.unseen(recent_files_df).inputFiles()
        )
        == 1
    )


def test_merges_small_files_into_one_sorted_file_per_day(staging, logs, log):
    for file_index in range(60):
        stage(
            staging,
            f"db/s/t/2024010{1 + file_index % 2}-0800{file_index:02d}000.csv",
            _make_insert_csv(1, 2),
        )
    ingest(staging, logs)
    sequences_by_file = read_column_by_file(log.location, "cdc_file_seq")
    assert [len(sequences) for sequences in sequences_by_file] == [60, 60]
    assert all(sequences == sorted(sequences) for sequences in sequences_by_file)


@pytest.mark.parametrize("whole_file_bytes", [1_000, 10_000_000])
def test_file_text_is_not_shuffled_even_with_late_arriving_file(
    staging, whole_file_bytes
):
    staging.whole_file_bytes = whole_file_bytes
    stage(staging, FIRST, _make_insert_csv("x" * 2_000_000))
    stage(staging, SECOND, _make_insert_csv("a"))
    stage(staging, "db/s/t/20231201-080000000.csv", _make_insert_csv("late"))
    with backlog_of(staging, staging.listing()) as backlog:
        plan_after_read = get_physical_plan(backlog.events("db/s/t")).rpartition(
            "file_text"
        )[0]
    assert plan_after_read and "Exchange" not in plan_after_read


def test_wide_table_values_map_to_correct_columns(staging, logs, log):
    columns = [f"c{n}" for n in range(150)]
    for path, header in ((FIRST, columns), (SECOND, columns[:0:-1])):
        fields = (f'"{name},""x"""' for name in header)
        stage(staging, path, f"{','.join(header)},Op\n{','.join(fields)},U\n")
    ingest(staging, logs)
    values = [f'{name},"x"' for name in columns]
    assert collect_row_counts(log.read(), *columns, "op") == {
        (*values, "U"): 1,
        (None, *values[1:], "U"): 1,
    }


def test_source_columns_do_not_overwrite_lineage_columns(staging, logs, log):
    stage(staging, FIRST, "Op,CDC_Year,a.b\nI,1999,x\n")
    ingest(staging, logs)
    assert collect_row_counts(log.read(), "cdc_year", "source-cdc_year", "a_b") == {
        (2024, "1999", "x"): 1
    }


def test_restore_rejects_paths_outside_staging_zone(spark, staging):
    archive_df = spark.createDataFrame(
        [("store://staging/../x.csv", "")], ["file_path", "file_text"]
    )
    with pytest.raises(Exception, match="not a path inside the staging zone"):
        staging.restore(archive_df)
