"""Tests for building daily snapshots from event logs."""

from datetime import date, timedelta
from pathlib import Path
from threading import Barrier

import pytest
from pyspark.sql import DataFrameWriter

from tests.builders import (
    KEYS,
    read_column_by_file,
    data_files,
    make_event,
    make_log_df,
    get_physical_plan,
    random_events,
    replayed,
    collect_row_counts,
    stage,
    stopping_in,
    collect_values_by_key,
)
from varve import SnapshotOptions, ingest, read_registry, run_day, snapshot_table
from varve.operators.snapshots import replay_log
from varve.plans.ingest import ingest_run
from varve.plans.parallel import for_each_table
from varve.plans.snapshot import backfill, catch_up
from varve.sources.event_log import EventLog, IncompleteIngestError
from varve.sources.registry import REGISTRY_COLUMNS
from varve.sources.snapshot_store import SnapshotStore

DAYS = [date(2024, 3, 7) + timedelta(days=n) for n in range(6)]
THURSDAY, FRIDAY, SATURDAY, *_ = DAYS


def _read_snapshot_states(store):
    states = {day: {} for day in store.dates()}
    for (day, key, value), count in collect_row_counts(
        store.read(), "cdc_snapshot_date", "k", "v"
    ).items():
        assert count == 1 and key not in states[day]
        states[day][key] = value
    return states


def test_replay_uses_latest_event_per_key(spark):
    early = "2024-03-07 08:00"
    late = "2024-03-07 09:00"
    events = [
        *(make_event("deleted", "I", early), make_event("deleted", "D", late)),
        *(
            make_event("updated", "I", early, "old"),
            make_event("updated", "U", late, "new"),
        ),
        *(
            make_event("returned", "D", early),
            make_event("returned", "I", late, "back"),
        ),
        *(make_event(None, "I", early, "old"), make_event(None, "I", late, "new")),
        *(make_event("odd op", "I", early), make_event("odd op", "u", late)),
        *(make_event("null op", "I", early), make_event("null op", None, late)),
        *(
            make_event("tenth", "U", early, "new", 10),
            make_event("tenth", "U", early, "old", 9),
        ),
        *(
            make_event("tie", "L", early, "new", 0, "2.csv"),
            make_event("tie", "L", early, "old", 0, "1.csv"),
        ),
        make_event("no sequence", "I", late, position=None),
    ]
    snapshot_df = replay_log(make_log_df(spark, events * 2), KEYS)
    assert collect_values_by_key(snapshot_df) == {
        "returned": "back",
        **dict.fromkeys(["updated", None, "tenth", "tie"], "new"),
    }
    assert collect_row_counts(snapshot_df, "op") == {("S",): 5}


def test_replay_applies_partial_group_limit_before_single_shuffle(spark):
    plan = get_physical_plan(replay_log(make_log_df(spark, random_events(0)), KEYS))
    assert plan.count("Exchange") == 1
    assert "Partial" in plan.partition("Exchange")[2].partition("WindowGroupLimit")[2]


def test_nightly_snapshots_match_full_replay(spark, log, store):
    events = random_events(1, count=80)
    log.append(make_log_df(spark, events))

    options = SnapshotOptions(skip_later_days=True)
    modes = [snapshot_table(log, store, KEYS, day, options) for day in DAYS[:4]]

    assert modes == ["rebuild", "incremental", "incremental", "incremental"]
    assert _read_snapshot_states(store) == {
        day: replayed(events, day) for day in DAYS[:4]
    }
    for keys in read_column_by_file(store.location, "k"):
        assert keys == sorted(keys, key=lambda key: (key is not None, key))


def test_store_write_sorts_each_file_by_key(spark, store):
    unsorted_df = spark.range(0, 200, numPartitions=2).selectExpr("hash(id) AS k")
    store.write(
        unsorted_df.filter("k > 0").union(unsorted_df.distinct()), THURSDAY, KEYS
    )
    assert all(
        keys == sorted(keys) for keys in read_column_by_file(store.location, "k")
    )


def test_replay_deduplicates_keys_in_base_snapshot(spark):
    base_rows = [row for row in random_events(2, count=40) if row[2] == "U"]
    events = [make_event("a", "U", "2024-03-13 08:00", "new")]
    assert collect_values_by_key(
        replay_log(make_log_df(spark, events), KEYS, make_log_df(spark, base_rows))
    ) == replayed(base_rows + events)


def test_backfill_date_range_ignores_unsequenced_events(spark, log, store):
    unsequenced_events = [
        make_event("b", "I", f"{day} 08:00", position=None)
        for day in (THURSDAY, DAYS[-1])
    ]
    log.append(make_log_df(spark, unsequenced_events))
    assert backfill(log, store, KEYS) == []
    log.append(make_log_df(spark, [make_event("a", "I", "2024-03-08 08:00")]))
    assert backfill(log, store, KEYS) == [FRIDAY]


def test_incremental_run_reads_only_required_partitions(spark, log, store):
    log.append(
        make_log_df(spark, [make_event(str(day), "I", f"{day} 08:00") for day in DAYS])
    )
    backfill(log, store, KEYS, through=FRIDAY)
    for table, required_partition in ((log, "cdc_day=9"), (store, str(FRIDAY))):
        for path in data_files(table.location):
            if required_partition not in path:
                Path(table.location.path, path).write_text(
                    "deliberately corrupted for the test"
                )

    assert snapshot_table(log, store, KEYS, SATURDAY) == "incremental"
    assert set(collect_values_by_key(store.state_on(SATURDAY))) == set(
        map(str, DAYS[:3])
    )


def test_rerun_overwrites_partition_even_when_result_is_empty(spark, log, store):
    log.append(make_log_df(spark, [make_event("a", "I", "2024-03-07 08:00", "x")]))
    backfill(log, store, KEYS, through=FRIDAY)
    thursday_files = data_files(store.location / f"cdc_snapshot_date={THURSDAY}")

    log.append(make_log_df(spark, [make_event("a", "D", "2024-03-08 08:00")]))
    snapshot_table(log, store, KEYS, FRIDAY)

    assert _read_snapshot_states(store) == {THURSDAY: {"a": "x"}, FRIDAY: {}}
    assert (
        data_files(store.location / f"cdc_snapshot_date={THURSDAY}") == thursday_files
    )


@pytest.mark.parametrize("keys", [KEYS, []])
def test_late_arriving_events_are_included_only_with_overlap(spark, log, store, keys):
    log.append(make_log_df(spark, [make_event("in time", "I", "2024-03-07 08:00")]))
    snapshot_table(log, store, keys, THURSDAY)
    log.append(make_log_df(spark, [make_event("late", "I", "2024-03-07 23:30")]))

    snapshot_table(log, store, keys, FRIDAY)
    assert set(collect_values_by_key(store.state_on(FRIDAY))) == {"in time"}
    snapshot_table(log, store, keys, FRIDAY, SnapshotOptions(overlap_days=1))
    assert set(collect_values_by_key(store.state_on(FRIDAY))) == {"in time", "late"}


def test_incomplete_snapshot_is_not_used_as_incremental_base(spark, log, store):
    log.append(make_log_df(spark, [make_event("a", "I", "2024-03-07 08:00")]))
    snapshot_table(log, store, KEYS, THURSDAY)
    with stopping_in(DataFrameWriter, "parquet"):
        snapshot_table(log, store, KEYS, THURSDAY)
    assert store.complete_dates() == []
    assert snapshot_table(log, store, KEYS, FRIDAY) == "rebuild"


def test_snapshot_rejects_log_with_incomplete_append(spark, log, store):
    with stopping_in(DataFrameWriter, "parquet"):
        log.append(make_log_df(spark, [make_event("a", "I", "2024-03-07 08:00")]))
    with pytest.raises(IncompleteIngestError):
        snapshot_table(log, store, KEYS, THURSDAY)


def test_interrupted_append_completes_only_when_its_files_are_reingested(
    staging, logs, log, store
):
    stage(staging, "db/s/t/20240307-080000000.csv", "Op,K\nI,a\nI,b\n")
    stage(staging, "db/s/t/FULLLOAD-20240307-010000000-LOAD00000001.csv", "K\nc\n")
    with stopping_in(EventLog, "finish_append"):
        ingest(staging, logs)

    ingest(staging, logs, kinds=["full_load"])
    log.append(make_log_df(staging.spark, [make_event("d", "I", "2024-03-07 09:00")]))
    with pytest.raises(IncompleteIngestError):
        snapshot_table(log, store, KEYS, THURSDAY)

    ingest(staging, logs, kinds=["change"])
    snapshot_table(log, store, KEYS, THURSDAY)
    assert set(collect_values_by_key(store.state_on(THURSDAY))) == set("abcd")


def test_interrupted_append_of_already_ingested_files_does_not_block_reads(
    staging, logs, log
):
    stage(staging, "db/s/t/20240307-080000000.csv", "Op,K\nI,a\n")
    with ingest_run(staging.listing(), staging, logs) as stale_run:
        ingest(staging, logs)
        with stopping_in(EventLog, "finish_append"):
            stale_run.append("db/s/t")
    ingest(staging, logs)
    assert log.read_between_appends().count() == 1


def test_concurrent_tables_use_separate_fair_scheduler_pools(spark):
    barrier = Barrier(3)

    def get_scheduler_pool(_):
        barrier.wait()
        return spark.sparkContext.getLocalProperty("spark.scheduler.pool")

    assert (
        len(set(for_each_table(spark, "abc", get_scheduler_pool).or_raise().values()))
        == 3
    )
    assert spark.conf.get("spark.scheduler.mode") == "FAIR"


def test_snapshot_neither_blocks_nor_includes_concurrent_ingest(
    staging, logs, log, store
):
    log.append(
        make_log_df(staging.spark, [make_event("before", "I", "2024-03-07 08:00")])
    )
    stage(staging, "db/s/t/20240307-090000000.csv", "Op,K\nI,meanwhile\n")

    class IngestBeforeWriteStore(SnapshotStore):
        def write(self, *args):
            ingest(staging, logs)
            super().write(*args)

    snapshot_table(log, IngestBeforeWriteStore(store.location), KEYS, THURSDAY)
    assert set(collect_values_by_key(store.state_on(THURSDAY))) == {"before"}
    assert set(collect_values_by_key(log.read())) == {"before", "meanwhile"}


def test_reads_legacy_logs_with_uppercase_columns_and_empty_files(spark, log, store):
    log_df = make_log_df(spark, [make_event("old", "L", "2024-03-07 08:00", "x")])
    legacy_df = log_df.withColumnsRenamed({"k": "K", "v": "V", "op": "Op"})
    legacy_df.write.partitionBy(*log.partition_columns).parquet(log.location.path)
    Path(log.location.path, "cdc_year=2024/cdc_month=3/cdc_day=7/empty.parquet").touch()
    log.append(make_log_df(spark, [make_event("new", "I", "2024-03-07 09:00", "y")]))

    snapshot_table(log, store, KEYS, THURSDAY)
    assert _read_snapshot_states(store) == {THURSDAY: {"old": "x", "new": "y"}}


def test_tables_are_discovered_at_any_depth_from_data_files_only(logs):
    for path in (
        "shallow/cdc_year=2024/cdc_month=3/cdc_day=7/a.parquet",
        "shallow/nested/cdc_year=2024/cdc_month=03/cdc_day=07/a.parquet",
        "db/s/markers/cdc_year=2024/cdc_month=3/cdc_day=7/_SUCCESS",
        "db/s/no_such_day/cdc_year=2024/cdc_month=2/cdc_day=30/a.parquet",
        "db/s/failed/_temporary/0/cdc_year=2024/cdc_month=3/cdc_day=7/a.parquet",
    ):
        (logs.root / path).write_json({})
    assert logs.table_paths() == ["shallow", "shallow/nested"]
    assert logs.table("shallow/nested").file_names() == {THURSDAY: ["a.parquet"]}


def test_interrupted_backfill_resumes_from_last_complete_date(spark, log, store):
    events = random_events(4)
    log.append(make_log_df(spark, events))
    with stopping_in(SnapshotStore, "write_dates", after_calls=1):
        backfill(log, store, KEYS, dates_per_pass=2)
    files_before = data_files(store.location)

    assert backfill(log, store, KEYS) == DAYS[2:]
    assert files_before.items() < data_files(store.location).items()
    assert _read_snapshot_states(store) == {day: replayed(events, day) for day in DAYS}
    assert backfill(log, store, KEYS) == []


@pytest.mark.parametrize("keys", [KEYS, []])
def test_catch_up_matches_nightly_runs(spark, log, snapshots, keys):
    log.append(make_log_df(spark, random_events(5)))
    nightly_store = snapshots.table("nightly")
    catch_up_store = snapshots.table("missed")
    for day in DAYS[:3]:
        snapshot_table(log, nightly_store, keys, day)
    catch_up_store.write(nightly_store.state_on(THURSDAY), THURSDAY, keys)

    assert catch_up(log, catch_up_store, keys, SATURDAY) == [FRIDAY, SATURDAY]
    assert collect_row_counts(catch_up_store.read()) == collect_row_counts(
        nightly_store.read()
    )


def test_run_day_separates_same_named_tables_and_resumes_after_failure(
    staging, logs, snapshots, tmp_path
):
    changes_csv = "Op,K,V\nI,1,a\nU,1,b\nU,2,b\nD,3,c"
    for schema in ("by_k", "by_v", "keyless"):
        stage(staging, f"db/{schema}/t/20240307-080000000.csv", changes_csv)
    (tmp_path / "keys.csv").write_text(
        "COLUMN_NAME,TABLE_NAME,SCHEMA_NAME\nK,t,by_k\nV,t,by_v\n"
    )
    registry_df = read_registry(staging.spark, tmp_path / "keys.csv")

    with stopping_in(SnapshotStore, "write", after_calls=1):
        run_day(staging, logs, snapshots, registry_df, THURSDAY)
    report = run_day(staging, logs, snapshots, registry_df, THURSDAY)

    assert report.ingested.consumed_files == {}
    assert set(report.snapshot_modes.values()) == {"rebuild"}
    assert {
        path: sorted(
            collect_row_counts(snapshots.table(path).read(), "k", "v").elements()
        )
        for path in snapshots.table_paths()
    } == {
        "db/by_k/t": [("1", "b"), ("2", "b")],
        "db/by_v/t": [("1", "a"), ("2", "b")],
        "db/keyless/t": [("1", "a"), ("1", "b"), ("2", "b")],
    }


def test_ingest_failure_skips_snapshot_only_for_failed_table(staging, logs, snapshots):
    for table_path in ("db/s/a", "db/s/b"):
        logs.table(table_path).append(
            make_log_df(staging.spark, [make_event("old", "I", "2024-03-06 08:00")])
        )
        stage(staging, f"{table_path}/20240307-080000000.csv", "Op,K\nI,new\n")
    registry_df = staging.spark.createDataFrame(
        [], ", ".join(f"{name} string" for name in REGISTRY_COLUMNS)
    )

    with stopping_in(EventLog, "append", after_calls=1):
        run_day(staging, logs, snapshots, registry_df, THURSDAY, tables_at_once=1)

    assert snapshots.table_paths() == ["db/s/a"]
    assert collect_row_counts(logs.ledger.read(), "table_path") == {("db/s/a",): 1}


def test_read_registry_rejects_missing_required_columns(spark, tmp_path):
    (tmp_path / "keys.csv").write_text("TABLE,COLUMN\nt,k\n")
    with pytest.raises(ValueError, match="TABLE_NAME"):
        read_registry(spark, tmp_path / "keys.csv")
