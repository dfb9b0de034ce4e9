"""Streaming results are independent of event order, batch boundaries, restarts and replays."""

from collections import Counter
from datetime import date, datetime, timedelta
from itertools import pairwise
from time import monotonic

from pyspark.sql.functions import length

from tests.builders import (
    KEYS,
    EVENT_SCHEMA,
    make_event,
    sort_by_change_order,
    make_log_df,
    random_events,
    replayed,
    collect_row_counts,
    stage,
    stopping_in,
    collect_values_by_key,
)
from varve.queries.mill import ORDERS, LakeExport
from varve.sources.event_log import EventLog
from varve.sources.versioned import VersionedTable
from varve.streaming.current import CurrentStateTable, CurrentTotals
from varve.streaming.day_close import DailySnapshotFinalizer
from varve.streaming.dedup import DeduplicatedLog
from varve.streaming.files import stream_into_current_table, stream_into_logs
from varve.streaming.history import HistoryTable
from varve.streaming.monitoring import ReplicationMonitor
from varve.streaming.runner import StreamRun


def _make_out_of_order_batches(events):
    """Split events into three out-of-order batches, followed by a replay of the first."""
    return [events[start::3] for start in (0, 1, 2, 0)]


def test_current_state_is_correct_after_each_batch(spark, folder):
    table, seen = CurrentStateTable(folder, KEYS), []
    for batch in _make_out_of_order_batches(random_events(0)):
        table.apply(make_log_df(spark, batch))
        seen += batch
        assert collect_values_by_key(table.read()) == replayed(seen)


def test_totals_retract_superseded_values(spark, folder):
    totals = CurrentTotals(folder, KEYS, groups=["v"], sums=["amount"])
    seen = []
    for batch_id, batch in enumerate(_make_out_of_order_batches(random_events(1))):
        batch_df = make_log_df(spark, batch).withColumn(
            "amount", length("k").cast("long")
        )
        if batch_id == 2:
            with stopping_in(VersionedTable, "replace"):
                totals.apply(batch_df)
        totals.apply(batch_df)

        seen += batch
        groups = {}
        for key, value in replayed(seen).items():
            groups.setdefault(value, []).append(len(key or ""))
        expected = {
            (value, len(amounts), sum(amounts)): 1 for value, amounts in groups.items()
        }
        assert collect_row_counts(totals.read()) == expected


def test_late_changes_shorten_history_validity_intervals(spark, folder):
    events = random_events(2)
    table = HistoryTable(folder, KEYS)
    for batch in _make_out_of_order_batches(events):
        table.apply(make_log_df(spark, batch))

    expected, next_time = Counter(), {}
    for key, _, op, filename, sequence, time, *_ in reversed(
        sort_by_change_order(events)
    ):
        if op in ("L", "S", "I", "U"):
            expected[filename, sequence, next_time.get(key)] = 1
        next_time[key] = datetime.fromisoformat(time)
    assert (
        collect_row_counts(table.read(), "cdc_filename", "cdc_file_seq", "valid_to")
        == expected
    )


def test_deduplicates_events_regardless_of_lateness(spark, folder):
    events = random_events(3)
    sink = DeduplicatedLog(EventLog(folder / "clean"), EventLog(folder / "aside"))
    for batch in _make_out_of_order_batches(events):
        sink.apply(make_log_df(spark, batch))
    sequenced = sort_by_change_order(events)
    assert collect_row_counts(sink.log.read()) == dict.fromkeys(sequenced, 1)
    assert collect_row_counts(sink.unsequenced.read()) == dict.fromkeys(
        set(events) - set(sequenced), 1
    )


def test_monitor_resumes_without_double_counting_and_merges_sessions(
    spark, folder, log
):
    monitor = ReplicationMonitor(folder / "hours")
    run_config = StreamRun(folder / "checkpoint")

    def append_and_get_sessions(*times):
        log.append(
            make_log_df(
                spark, [make_event("a", "U", f"2024-03-10 {time}") for time in times]
            )
        )
        monitor.follow({"t": log.stream(EVENT_SCHEMA)}, run_config)
        rows = collect_row_counts(
            monitor.stretches(), "first_event_at", "last_event_at", "row_count"
        )
        return sorted(
            (f"{first:%H:%M}", f"{last:%H:%M}", count) for first, last, count in rows
        )

    assert append_and_get_sessions("01:00", "01:59", "02:59") == [
        ("01:00", "01:59", 2),
        ("02:59", "02:59", 1),
    ]
    assert append_and_get_sessions("02:30") == [("01:00", "02:59", 4)]


def test_finalizes_days_after_grace_period_and_routes_late_events_to_corrections(
    spark, folder, store
):
    logs = EventLog(folder / "accepted"), EventLog(folder / "late")
    finalizer = DailySnapshotFinalizer(*logs, store, KEYS, quorum=1)
    snapshot_date = date(2024, 3, 7)

    def apply_batch(*events):
        finalizer.apply(make_log_df(spark, events))

    apply_batch(
        make_event("a", "I", "2024-03-07 08:00"),
        make_event("b", "I", "2024-03-08 00:59"),
    )
    assert store.dates() == []

    finalizing_batch = [
        make_event("in grace", "I", "2024-03-07 23:00"),
        make_event("b", "U", "2024-03-08 01:00"),
    ]
    apply_batch(*finalizing_batch)
    apply_batch(*finalizing_batch, make_event("straggler", "I", "2024-03-07 23:30"))

    assert store.dates() == [snapshot_date]
    assert set(collect_values_by_key(store.state_on(snapshot_date))) == {
        "a",
        "in grace",
    }
    assert set(collect_values_by_key(finalizer.corrections.read())) == {"straggler"}
    assert collect_row_counts(finalizer.summary()) == {
        (snapshot_date, True, 2, 2, 1): 1,
        (date(2024, 3, 8), False, 0, 2, 0): 1,
    }


def test_clock_skew_does_not_finalize_days_early(spark, folder, store):
    finalizer = DailySnapshotFinalizer(
        EventLog(folder / "accepted"), EventLog(folder / "late"), store, KEYS
    )

    def apply_and_get_dates(*times):
        for time in times:
            finalizer.apply(
                make_log_df(spark, [make_event("a", "U", f"2024-03-{time}")])
            )
        return store.dates()

    assert (
        apply_and_get_dates("07 08:00", "17 08:00", "17 08:00", "17 08:00", "07 09:00")
        == []
    )
    assert apply_and_get_dates("08 02:00", "08 03:00") == []
    assert apply_and_get_dates("18 08:00") == [date(2024, 3, 7)]
    assert finalizer.corrections.read().isEmpty()


def test_finalization_lag_is_bounded_in_actual_arrival_order(
    spark, folder, store, exports
):
    export = LakeExport(spark, exports["medium"])
    arrivals_df = export.table(
        "order_log_arrivals", "cdc_filename string, arrived_at timestamp_ntz"
    )
    events_df = export.log(ORDERS).join(arrivals_df, "cdc_filename")
    finalizer = DailySnapshotFinalizer(
        EventLog(folder / "accepted"), EventLog(folder / "late"), store, ORDERS.keys
    )
    for start, end in pairwise(
        date(2023, 11, 27) + timedelta(days=9 * n) for n in range(5)
    ):
        finalizer.apply(
            events_df.filter(f"arrived_at BETWEEN '{start}' AND '{end}'").drop(
                "arrived_at"
            )
        )
        assert end - timedelta(days=5) <= finalizer.closed_through() < end


def test_streaming_history_preserves_source_column_named_valid_to(spark, folder):
    table = HistoryTable(folder, KEYS)
    for event in (
        make_event("a", "I", "2024-03-07", "x"),
        make_event("a", "D", "2024-03-08"),
    ):
        table.apply(make_log_df(spark, [event]).withColumnRenamed("v", "valid_to"))
    assert collect_row_counts(table.read(), "source-valid_to", "valid_to") == {
        ("x", datetime(2024, 3, 8)): 1
    }


def test_single_key_batch_reads_one_bucket(spark, folder):
    table = CurrentStateTable(folder, KEYS)
    batch_df = make_log_df(spark, [make_event("busy", "U", "2024-03-13")])
    for df in (make_log_df(spark, random_events(0)), batch_df):
        table.apply(df)
    stored_df = table.stored.read_copies(near=batch_df)
    assert len({path.split("/")[-2] for path in stored_df.inputFiles()}) == 1
    assert collect_row_counts(stored_df, "k")["busy",] == 2


def test_file_stream_ingests_new_tables_and_columns_without_duplicates(
    staging, logs, folder
):
    stage(staging, "db/s/t/20240307-080000000.csv", "Op,K\nI,a\n")
    stream_into_logs(staging, logs, StreamRun(folder / "checkpoint"))

    stage(staging, "db/s/t/20240301-080000000.csv", "Op,K,V\nI,b,new\n")
    stage(staging, "db/s/later/20240308-080000000.csv", "Op,K,V\nI,c,new\n")
    stage(staging, "db/s/later/notes.csv", "K\nd\n")
    stream_into_logs(staging, logs, StreamRun(folder / "checkpoint"))
    stream_into_logs(staging, logs, StreamRun(folder / "checkpoint that was lost"))

    assert {
        path: collect_values_by_key(logs.table(path).read())
        for path in logs.table_paths()
    } == {
        "db/s/t": {"a": None, "b": "new"},
        "db/s/later": {"c": "new"},
    }
    assert logs.ledger.quarantined().count() == 1


def test_late_arriving_file_does_not_restore_deleted_key(staging, folder):
    table = CurrentStateTable(folder / "current", KEYS)
    stage(staging, "db/s/t/20240308-080000000.csv", "Op,K\nD,a\n")
    run_config = StreamRun(folder / "checkpoint", every="100 milliseconds")
    query = stream_into_current_table(staging, "db/s/t", table, run_config)

    def await_version(version):
        deadline = monotonic() + 120
        while table.stored.latest().number < version:
            assert not query.awaitTermination(0.1) and monotonic() < deadline

    try:
        await_version(1)
        temp_file = stage(staging, "draft", "Op,K,V\nI,a,old\nI,b,old\n")
        temp_file.rename(temp_file.parent / "db/s/t/20240307-080000000.csv")
        await_version(2)
    finally:
        query.stop()
    assert collect_values_by_key(table.read()) == {"b": "old"}
