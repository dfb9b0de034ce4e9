"""Tests for jobs that modify stored data: compaction, retention, purge, restatement and merge."""

from datetime import date
from functools import partial

import pytest

from tests.builders import (
    KEYS,
    read_column_by_file,
    data_files,
    make_event,
    make_log_df,
    random_events,
    replayed,
    collect_row_counts,
    stage,
    stopping_in,
    collect_values_by_key,
)
from varve import ingest, snapshot_table
from varve.functions.conversions import to_decimal
from varve.operators.compare import detect_snapshot_drift
from varve.operators.frames import listed
from varve.operators.snapshots import replay_log
from varve.plans.maintenance import (
    apply_retention,
    compact,
    purge_deleted_keys,
    retract_files,
)
from varve.plans.publish import merge_changes, publish_typed
from varve.plans.restate import restate
from varve.plans.snapshot import backfill
from varve.sources.dated_table import DatePartitionedTable
from varve.sources.event_log import EventLog
from varve.sources.storage import Location
from varve.sources.versioned import VersionedTable

THURSDAY = date(2024, 3, 7)
FRIDAY = date(2024, 3, 8)
SUNDAY = date(2024, 3, 10)


def test_compaction_deduplicates_rows_into_sorted_size_limited_files(spark, folder):
    events = random_events(0)
    log = EventLog(folder, rows_per_file=40)
    for batch in (events[::2], events[1::2]):
        log.append(make_log_df(spark, batch))
    compact(log)
    files_before = data_files(folder)
    assert compact(log) == [] and data_files(folder) == files_before

    log.append(make_log_df(spark, events[:1]))
    assert compact(log) == [date(*events[0][-3:])]
    assert collect_row_counts(log.read()) == dict.fromkeys(events, 1)
    for sequences in read_column_by_file(folder, "cdc_file_seq"):
        assert len(sequences) <= 40
        assert sequences == sorted(sequences, key=lambda sequence: sequence or "")


def test_next_job_recovers_partition_lost_in_interrupted_rewrite(spark, log):
    events = random_events(1)
    log.append(make_log_df(spark, events))
    with stopping_in(DatePartitionedTable, "_overwrite"):
        compact(log)
    partition = log.location / "cdc_year=2024/cdc_month=3/cdc_day=7"
    make_log_df(spark, []).select("k").write.parquet(partition.path, mode="overwrite")

    with log.lock():
        assert collect_row_counts(log.read()) == dict.fromkeys(events, 1)


def test_retention_preserves_later_snapshots(spark, log):
    events = random_events(2)
    log.append(make_log_df(spark, events))
    apply_retention(log, KEYS, SUNDAY)
    retained_rows = collect_row_counts(log.read())

    keys_before_cutoff = [
        row[0] for row in retained_rows.elements() if date(*row[-3:]) < SUNDAY
    ]
    assert len(keys_before_cutoff) == len(set(keys_before_cutoff))
    for day in (date(2024, 3, 9), SUNDAY, date.max):
        assert replayed(retained_rows, day) == replayed(events, day)
    files_before = data_files(log.location)
    assert (
        apply_retention(log, KEYS, SUNDAY) == []
        and data_files(log.location) == files_before
    )


@pytest.mark.parametrize("keys", [[], ["misspelt"]])
def test_destructive_jobs_reject_invalid_key_columns(spark, log, store, keys):
    log.append(make_log_df(spark, [make_event("a", "I", "2024-03-07 08:00")]))
    with pytest.raises(ValueError, match="not a key"):
        apply_retention(log, keys, SUNDAY)
    with pytest.raises(ValueError, match="not a key"):
        purge_deleted_keys(log, store, keys, SUNDAY)


def test_resumed_purge_removes_only_keys_deleted_before_cutoff(spark, log, store):
    retained_events = [
        *(
            make_event("returned", "D", "2024-03-07 08:00"),
            make_event("returned", "I", "2024-03-08 08:00"),
        ),
        *(
            make_event("odd op", "I", "2024-03-07 08:00"),
            make_event("odd op", "X", "2024-03-08 08:00"),
        ),
        *(
            make_event("recent", "I", "2024-03-07 08:00"),
            make_event("recent", "D", "2024-03-10 08:00"),
        ),
        make_event(None, "D", "2024-03-07 08:00"),
    ]
    expired_events = [make_event("gone", "I", "2024-03-07 08:00")] * 2 + [
        make_event("gone", "D", "2024-03-09 08:00")
    ]
    log.append(make_log_df(spark, retained_events + expired_events))
    backfill(log, store, KEYS)
    unaffected_partitions = [log.location / "cdc_year=2024/cdc_month=3/cdc_day=10"]
    unaffected_partitions.append(store.location / f"cdc_snapshot_date={SUNDAY}")
    files_before = list(map(data_files, unaffected_partitions))
    expected_snapshot_rows = collect_row_counts(store.read().filter("k != 'gone'"))

    with stopping_in(DatePartitionedTable, "rewrite", after_calls=1):
        purge_deleted_keys(log, store, KEYS, SUNDAY)
    purged_df = purge_deleted_keys(log, store, KEYS, SUNDAY)

    assert collect_row_counts(purged_df, "k", "log_rows_removed") == {("gone", 3): 1}
    assert collect_row_counts(log.read()) == dict.fromkeys(retained_events, 1)
    assert collect_row_counts(store.read()) == expected_snapshot_rows
    assert list(map(data_files, unaffected_partitions)) == files_before


def test_restatement_rewrites_only_corrected_partitions(
    staging, logs, snapshots, log, store
):
    initial_events = [
        make_event(key, "I", "2024-03-07 08:00", "old") for key in ("a", "b", "c")
    ]
    log.append(make_log_df(staging.spark, initial_events))
    backfill(log, store, KEYS, through=FRIDAY)
    thursday_files = data_files(store.location / f"cdc_snapshot_date={THURSDAY}")
    stage(staging, "db/s/t/20240308-120000000.csv", "Op,K,V\nU,a,new\nD,b\nI,d,new\n")

    with stopping_in(EventLog, "append"):
        restate(staging, logs, snapshots, "db/s/t", KEYS)
    corrections_df = restate(staging, logs, snapshots, "db/s/t", KEYS)

    assert dict(collect_row_counts(corrections_df, "k", "correction").elements()) == {
        "a": "replaced",
        "b": "removed",
        "d": "added",
    }
    assert collect_values_by_key(store.state_on(FRIDAY)) == {
        "a": "new",
        "c": "old",
        "d": "new",
    }
    assert (
        data_files(store.location / f"cdc_snapshot_date={THURSDAY}") == thursday_files
    )
    assert restate(staging, logs, snapshots, "db/s/t", KEYS).isEmpty()
    assert log.read().count() == 6


def test_restatement_applies_already_ingested_late_files(staging, logs, snapshots):
    log = logs.table("db/s/t")
    store = snapshots.table("db/s/t")
    nightly_batches = [
        {"07-08": "I,a,old\nI,b,old\nI,c,old"},
        {"07-23": "U,a,late\nD,b\nU,c,late", "08-08": "D,c"},
    ]
    for day, files in zip((THURSDAY, FRIDAY), nightly_batches):
        for day_hour, records in files.items():
            stage(staging, f"db/s/t/202403{day_hour}0000000.csv", f"Op,K,V\n{records}")
        ingest(staging, logs)
        snapshot_table(log, store, KEYS, day)

    corrections_df = restate(staging, logs, snapshots, "db/s/t", KEYS)

    assert set(
        collect_row_counts(corrections_df, "cdc_snapshot_date", "k", "correction")
    ) == {
        *((day, "a", "replaced") for day in (THURSDAY, FRIDAY)),
        *((day, "b", "removed") for day in (THURSDAY, FRIDAY)),
        (THURSDAY, "c", "replaced"),
    }
    assert detect_snapshot_drift(log.read(), store.read(), KEYS).isEmpty()
    assert restate(staging, logs, snapshots, "db/s/t", KEYS).isEmpty()


def test_retraction_corrects_snapshots_from_file_date_onward(spark, log, store):
    resent_events = [
        make_event(key, "I", "2024-03-08 08:00", "replayed", file="again.csv")
        for key in "ab"
    ]
    log.append(
        make_log_df(
            spark, [make_event("a", "I", "2024-03-07 08:00", "true"), *resent_events]
        )
    )
    backfill(log, store, KEYS, through=SUNDAY)
    thursday_files = data_files(store.location / f"cdc_snapshot_date={THURSDAY}")

    retract_files(log, store, KEYS, listed(spark, "file_path", ["again.csv"]))

    assert collect_row_counts(store.read(), "k", "v") == {("a", "true"): 4}
    assert (
        data_files(store.location / f"cdc_snapshot_date={THURSDAY}") == thursday_files
    )


def test_merge_is_atomic_and_idempotent(spark, folder):
    events = random_events(3)
    table = VersionedTable(folder)
    log_df = make_log_df(spark, events)
    table.replace(replay_log(log_df.filter("cdc_day <= 8"), KEYS))
    changes_df = log_df.filter("cdc_day >= 8")

    with stopping_in(Location, "publish_json"):
        merge_changes(table, changes_df, KEYS)
    assert collect_values_by_key(table.read()) == replayed(events, FRIDAY)

    merge_changes(table, changes_df, KEYS)
    rerun_df = merge_changes(table, changes_df, KEYS)
    assert set(collect_row_counts(rerun_df, "merge_action")) == {
        ("kept",),
        ("ignored",),
    }
    assert collect_values_by_key(table.read()) == replayed(events)


def test_failed_casts_are_quarantined_with_raw_values(spark, folder):
    raw_values = {"fits": " 1.5 ", "too fine": "1.55", "word": "n/a", "null": None}
    raw_df = spark.createDataFrame(list(raw_values.items()), "k string, v string")
    table = VersionedTable(folder / "typed")
    quarantine = VersionedTable(folder / "rejected")

    publish_typed(
        raw_df,
        KEYS,
        {"v": partial(to_decimal, precision=3, scale=1)},
        table,
        quarantine,
    )

    assert collect_values_by_key(table.read()) == dict.fromkeys(raw_values) | {
        "fits": 1.5
    }
    assert collect_row_counts(quarantine.read()) == {
        ("too fine", "v", "1.55"): 1,
        ("word", "v", "n/a"): 1,
    }
