"""Task count scales with table size, keeping partition sizes bounded and results unchanged."""

from datetime import date

import pytest

from tests.builders import (
    KEYS,
    read_column_by_file,
    make_event,
    sort_by_change_order,
    max_partition_rows,
    make_log_df,
    get_physical_plan,
    random_events,
    replayed,
    collect_row_counts,
    stage,
    collect_values_by_key,
)
from varve.operators.activity import count_changes_by_day
from varve.operators.log_audit import logged_files
from varve.operators.newest import deduplicate_rows
from varve.operators.snapshots import replay_log
from varve.plans.restate import rebuild_dates, restate
from varve.plans.snapshot import backfill, snapshot_table
from varve.sources.event_log import EventLog
from varve.sources.scans import with_sized_shuffle_partitions
from varve.streaming.day_close import DailySnapshotFinalizer
from varve.streaming.dedup import DeduplicatedLog

EVENTS = [
    *random_events(0),
    *(make_event(f"key {n}", "L", "2024-03-07", "x") for n in range(200)),
]
LAST_DAY = date(2024, 3, 12)


@pytest.mark.parametrize("keys", [KEYS, []])
def test_backfill_sizes_partitions_by_total_rows_across_dates(
    spark, log, store, monkeypatch, keys
):
    monkeypatch.setattr(
        "varve.operators.snapshots.DAILY_ROWS_PER_TASK", 300, raising=False
    )
    log.append(make_log_df(spark, EVENTS))
    dates = backfill(log, store, keys)
    if keys:
        assert all(
            collect_values_by_key(store.state_on(day)) == replayed(EVENTS, day)
            for day in dates
        )
    else:
        assert store.state_on(LAST_DAY).count() == sum(
            event[2] in [*"LSIU"] for event in EVENTS
        )
    assert (
        max(map(len, read_column_by_file(store.location.path, "k"))) * len(dates) < 600
    )


@pytest.mark.parametrize("closes_days", [True, False])
def test_deduplicates_large_batch_in_bounded_partitions(
    spark, folder, log, store, monkeypatch, closes_days
):
    monkeypatch.setattr("varve.operators.skew.ROWS_PER_TASK", 60, raising=False)
    sizes, original_append = [], log.append
    monkeypatch.setattr(
        log,
        "append",
        lambda df: (sizes.append(max_partition_rows(df)), original_append(df)),
    )
    side_output = EventLog(folder / "aside")
    sink = (
        DailySnapshotFinalizer(log, side_output, store, KEYS)
        if closes_days
        else DeduplicatedLog(log, side_output)
    )
    sink.apply(make_log_df(spark, EVENTS))
    assert collect_row_counts(log.read()) == dict.fromkeys(
        sort_by_change_order(EVENTS), 1
    )
    assert max(sizes) < 120


def test_counts_logged_file_records_in_bounded_partitions(spark, monkeypatch):
    logs = {"t": make_log_df(spark, EVENTS[:600])}
    expected = collect_row_counts(logged_files(logs))
    monkeypatch.setattr("varve.operators.skew.ROWS_PER_TASK", 30, raising=False)
    files_df = logged_files(logs)
    num_tasks = max(20, spark.sparkContext.defaultParallelism)
    assert get_physical_plan(files_df).count(
        "Exchange"
    ) == 2 and f", {num_tasks}), REPARTITION" in get_physical_plan(files_df)
    assert collect_row_counts(files_df) == expected


def test_rebuilds_restated_dates_in_bounded_partitions(spark, store, monkeypatch):
    monkeypatch.setattr(
        "varve.operators.snapshots.DAILY_ROWS_PER_TASK", 100, raising=False
    )
    dates = [date(2024, 3, 10), LAST_DAY]
    rebuild_dates(make_log_df(spark, EVENTS), store, KEYS, dates)
    assert all(
        collect_values_by_key(store.state_on(day)) == replayed(EVENTS, day)
        for day in dates
    )
    assert (
        max(map(len, read_column_by_file(store.location.path, "k"))) * len(dates) < 200
    )


def test_daily_counts_deduplicate_rows_in_bounded_partitions(spark, monkeypatch):
    events_df = make_log_df(spark, EVENTS)
    logs = {"a": events_df, "b": events_df}
    expected = collect_row_counts(count_changes_by_day(logs))
    monkeypatch.setattr("varve.operators.skew.ROWS_PER_TASK", 60, raising=False)
    deduped_df = deduplicate_rows(events_df, ["op"])
    assert (
        deduped_df.count() == len(set(EVENTS)) and max_partition_rows(deduped_df) < 120
    )
    assert get_physical_plan(deduped_df).count("Exchange") == 1
    assert collect_row_counts(count_changes_by_day(logs)) == expected


def test_ingests_and_restates_many_late_events_in_bounded_partitions(
    spark, staging, logs, snapshots, log, store, configure, monkeypatch
):
    log.append(make_log_df(spark, EVENTS))
    rebuild_dates(log.read(), store, KEYS, [LAST_DAY])
    late_values = {f"late {n}": str(n) for n in range(600)}
    records = "".join(f"I,{key},{value}\n" for key, value in late_values.items())
    stage(staging, "db/s/t/20240309-080000000.csv", f"Op,K,V\n{records}")
    configure("spark.sql.shuffle.partitions", 1)
    monkeypatch.setattr("varve.operators.skew.SORTED_ROWS_PER_TASK", 100, raising=False)

    corrections_df = restate(staging, logs, snapshots, "db/s/t", KEYS)
    assert collect_row_counts(corrections_df, "k", "correction") == {
        (key, "added"): 1 for key in late_values
    }
    assert (
        collect_values_by_key(store.state_on(LAST_DAY))
        == replayed(EVENTS) | late_values
    )
    assert collect_values_by_key(log.read([date(2024, 3, 9)])) == late_values
    for output_dir in (
        store.location,
        log.location / "cdc_year=2024/cdc_month=3/cdc_day=9",
    ):
        assert max(map(len, read_column_by_file(output_dir.path, "k"))) <= 150


def test_snapshot_partitions_are_bounded_regardless_of_session_shuffle_partitions(
    spark, log, store, configure, monkeypatch
):
    log.append(make_log_df(spark, EVENTS))
    configure("spark.sql.shuffle.partitions", 1)
    monkeypatch.setattr("varve.operators.skew.SORTED_ROWS_PER_TASK", 50, raising=False)
    original_conf = spark.conf.getAll
    for day, mode in {LAST_DAY: "rebuild", date(2024, 3, 13): "incremental"}.items():
        assert snapshot_table(log, store, KEYS, day) == mode
        assert collect_values_by_key(store.state_on(day)) == replayed(EVENTS)
    for keys in read_column_by_file(store.location.path, "k"):
        assert len(keys) <= 75 and keys == sorted(keys, key=lambda key: key or "")
    assert spark.conf.getAll == original_conf


def test_shuffle_sized_by_row_count_preserves_map_side_reduction(spark, monkeypatch):
    monkeypatch.setattr("varve.operators.skew.SORTED_ROWS_PER_TASK", 30)
    df = make_log_df(spark, EVENTS[:600])
    reduce_side, map_side = get_physical_plan(
        with_sized_shuffle_partitions(replay_log(df, KEYS), df)
    ).split("Exchange")
    assert (
        ", 20), ENSURE_REQUIREMENTS" in map_side
        and "Partial" in map_side
        and "Final" in reduce_side
    )
