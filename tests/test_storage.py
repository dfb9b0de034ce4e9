"""Tests for locks, versioned tables and scratch space."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JError
from pyspark.sql.functions import desc

from tests.builders import (
    KEYS,
    make_event,
    make_log_df,
    stopping_in,
    collect_values_by_key,
)
from varve.sources import versioned
from varve.sources.event_log import EventLog, IncompleteIngestError
from varve.sources.locks import LeaseLostError, table_lock
from varve.sources.scratch import SHARED_FOLDER_SETTING, materialize, workspace
from varve.sources.storage import Location
from varve.sources.versioned import UpsertTable, VersionedTable


def _pairs(spark, **values):
    return spark.createDataFrame(list(values.items()), "k string, v int")


def test_lock_is_mutually_exclusive(folder):
    holders, holder_counts = set(), []

    def hold_lock(worker_id):
        with table_lock(folder):
            holders.add(worker_id)
            time.sleep(0.05)
            holder_counts.append(len(holders))
            holders.remove(worker_id)

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(hold_lock, range(12)))
    assert holder_counts == [1] * 12


def test_active_lock_holder_renews_lease(folder):
    with table_lock(folder, lease_seconds=2), pytest.raises(TimeoutError):
        with table_lock(folder, lease_seconds=2, wait_seconds=2.5):
            pass


def test_stale_lock_expires(folder):
    stale_lock_file = folder / "_locks/writers/claim-of-a-dead-job"
    stale_lock_file.write_json({})
    os.utime(stale_lock_file.path, (0, time.time() - 3_600))
    with table_lock(folder, wait_seconds=0):
        assert stale_lock_file.exists()


def _raise_storage_error(*_):
    raise Py4JError("the store is away")


def test_failed_lease_renewal_is_retried(folder, monkeypatch):
    with table_lock(folder, lease_seconds=3) as require_lock_held:
        with monkeypatch.context() as outage:
            outage.setattr(Location, "write_json", _raise_storage_error)
            time.sleep(0.7)
        time.sleep(2)
        require_lock_held()


def test_lost_lease_fails_job_before_write(spark, log, monkeypatch):
    short_lease_lock = partial(table_lock, lease_seconds=1)
    monkeypatch.setattr("varve.sources.dated_table.table_lock", short_lease_lock)
    with pytest.raises(LeaseLostError), log.lock():
        with monkeypatch.context() as outage:
            outage.setattr(Location, "write_json", _raise_storage_error)
            time.sleep(1)
        log.append(make_log_df(spark, [make_event("a", "I", "2024-03-07")]))
    assert not log.has_data()


def test_lost_lease_cancels_running_write(spark, folder, monkeypatch):
    long_running_df = spark.range(0, 10**13, numPartitions=1).filter("xxhash64(id) = 0")
    with pytest.raises(Exception, match="cancelled"), table_lock(
        folder, lease_seconds=1
    ):
        monkeypatch.setattr(Location, "write_json", _raise_storage_error)
        long_running_df.write.parquet(f"{folder}/rows")


def test_truncated_pending_marker_still_signals_incomplete_append(spark, log):
    with stopping_in(EventLog, "finish_append"):
        log.append(make_log_df(spark, [make_event("a", "I", "2024-03-07")]))
    (log.location / "_pending.json").write_bytes(b"")
    with pytest.raises(IncompleteIngestError):
        log.read_between_appends()


def test_readers_keep_their_version_when_table_is_replaced(spark, folder):
    table = VersionedTable(folder)
    assert table.read().isEmpty()
    first_version_df = table.replace(_pairs(spark, a=1))
    table.replace(_pairs(spark, b=2), reason="test")

    assert (
        collect_values_by_key(first_version_df),
        collect_values_by_key(table.read()),
    ) == ({"a": 1}, {"b": 2})
    assert (table.latest().number, table.latest().note) == (2, {"reason": "test"})
    assert len(table.superseded_folders()) == 1


def test_writer_deletes_only_its_own_superseded_versions(spark, folder, monkeypatch):
    monkeypatch.setattr(versioned, "KEEP_SUPERSEDED_SECONDS", 0)
    previous_run_df = VersionedTable(folder).replace(_pairs(spark, a=1))
    table = VersionedTable(folder)
    for value in (2, 3):
        table.replace(_pairs(spark, a=value))

    assert len(table.superseded_folders()) == 1
    assert (
        collect_values_by_key(previous_run_df),
        collect_values_by_key(table.read()),
    ) == ({"a": 1}, {"a": 3})


def test_commit_never_overwrites_existing_commit(folder):
    folder.publish_json("1.json", {"by": "first"})
    with pytest.raises(FileExistsError):
        folder.publish_json("1.json", {"by": "second"})
    assert (folder / "1.json").read_json() == {"by": "first"}


def test_upserts_are_compacted_to_stay_within_max_layers(spark, folder):
    table = UpsertTable(folder, KEYS, [desc("v")], max_layers=2)
    for values in ({"a": 5, "b": 1}, {"a": 3}, {"b": 2}, {"c": 1}):
        table.upsert(_pairs(spark, **values))
        assert len(table.latest().layers) <= 2
    assert collect_values_by_key(table.read()) == {"a": 5, "b": 2, "c": 1}


def test_workspace_is_created_in_shared_folder_and_deleted_on_exit(spark):
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    with workspace(spark, "test") as scratch:
        (file_path,) = materialize(spark.range(3).coalesce(1), scratch).inputFiles()
        assert Location(spark, file_path).qualified.startswith(
            Location(spark, shared_dir).qualified
        )
    assert not scratch.exists()


def test_workspace_requires_shared_folder_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        with workspace(SimpleNamespace(conf={}, sparkContext=spark_context), "test"):
            pass
