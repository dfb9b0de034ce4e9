"""Tests that data removed from the lake is never re-ingested and leaves no copy in any file."""

import os
import time
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import KEYS, data_files, collect_row_counts, stage, stopping_in
from varve import ingest
from varve.operators.frames import listed
from varve.plans.erasure import erase_subject
from varve.plans.maintenance import (
    apply_retention,
    compact,
    purge_deleted_keys,
    retract_files,
)
from varve.plans.snapshot import backfill
from varve.sources.dated_table import DatePartitionedTable
from varve.sources.leftovers import UnreadableOrphanFileError

SUNDAY = date(2024, 3, 10)
INSERTS = "db/s/t/20240307-080000000.csv"
DELETES = "db/s/t/20240308-080000000.csv"

REMOVAL_OPERATIONS = {
    "purge": lambda log, store: purge_deleted_keys(log, store, KEYS, SUNDAY),
    "retention": lambda log, _: apply_retention(log, KEYS, SUNDAY),
    "retraction": lambda log, store: retract_files(
        log, store, KEYS, listed(log.spark, "file_path", [f"store://staging/{INSERTS}"])
    ),
}


def _read_all_values(*zones):
    """Return the distinct values in all Parquet files under the zones, including hidden files."""
    files = (file for zone in zones for file in Path(zone.root.path).rglob("*.parquet"))
    columns = (
        column for file in files for column in pq.ParquetFile(file).read().columns
    )
    return {value for column in columns for value in column.to_pylist()}


def _redeliver_files(staging):
    for file in Path(staging.root.path).rglob("*.csv"):
        os.utime(file, (0, time.time() + 60))


@pytest.fixture
def deleted_key(staging, logs):
    stage(staging, INSERTS, "Op,K,V\nI,stays,plain\nI,gone,secret\n")
    stage(staging, DELETES, "Op,K\nD,gone\n")
    ingest(staging, logs)


@pytest.mark.usefixtures("deleted_key")
@pytest.mark.parametrize("job", REMOVAL_OPERATIONS)
def test_redelivery_skips_removed_records_but_ingests_new_ones(
    staging, logs, log, store, job
):
    REMOVAL_OPERATIONS[job](log, store)
    remaining_rows = collect_row_counts(log.read(), "k", "v")
    assert ("gone", "secret") not in remaining_rows

    _redeliver_files(staging)
    ingest(staging, logs)
    assert collect_row_counts(log.read(), "k", "v") == remaining_rows

    stage(staging, INSERTS, "Op,K,V\nI,stays,plain\nI,gone,secret\nI,added,new\n")
    ingest(staging, logs)
    assert collect_row_counts(log.read(), "k", "v") == {
        **remaining_rows,
        ("added", "new"): 1,
    }


@pytest.mark.usefixtures("deleted_key")
def test_purge_covers_orphan_files_from_interrupted_compaction(
    logs, snapshots, log, store
):
    backfill(log, store, KEYS)
    with stopping_in(DatePartitionedTable, "_overwrite"):
        compact(log)
    purge_deleted_keys(log, store, KEYS, SUNDAY)
    assert log.leftover_folders()
    assert _read_all_values(logs, snapshots) & {"gone", "secret", "plain"} == {"plain"}


@pytest.mark.usefixtures("deleted_key")
def test_unreadable_orphan_file_raises_with_file_name(log, store):
    (log.location / "_temporary/1/part-0.parquet").write_bytes(
        b"cut short for the test"
    )
    with pytest.raises(UnreadableOrphanFileError, match="part-0.parquet"):
        purge_deleted_keys(log, store, KEYS, SUNDAY)


def test_subject_is_erased_from_all_tables_and_not_reingested(staging, logs, snapshots):
    def stage_records(table, day, records):
        header = {"orders": "Op,K,Buyer", "lines": "Op,K,V", "notes": "Op,K,V"}[table]
        stage(
            staging,
            f"db/s/{table}/202403{day:02d}-080000000.csv",
            f"{header}\n{records}",
        )

    def erase():
        return erase_subject(
            staging, logs, snapshots, "buyer", "erased", "k", tables_at_once=1
        )

    stage_records("orders", 7, "I,first,erased\nI,,erased\nI,other,someone")
    stage_records("orders", 8, "U,first,someone")
    stage_records("lines", 7, "I,first,secret\nI,staged,secret")
    stage_records("lines", 8, "I,other,plain\nI,,plain")
    ingest(staging, logs)
    for path in logs.table_paths():
        backfill(logs.table(path), snapshots.table(path), KEYS)
    stage_records("orders", 9, "I,staged,erased")
    unaffected_partition = logs.root / "db/s/lines/cdc_year=2024/cdc_month=3/cdc_day=8"
    files_before = data_files(unaffected_partition)
    with stopping_in(DatePartitionedTable, "_overwrite"):
        compact(logs.table("db/s/orders"))

    with stopping_in(DatePartitionedTable, "_overwrite", after_calls=2):
        erase()
    erase()
    _redeliver_files(staging)
    stage_records("notes", 9, "I,first,secret\nI,other,plain")
    ingest(staging, logs)

    assert not _read_all_values(logs, snapshots) & {
        "erased",
        "first",
        "staged",
        "secret",
    }
    assert {
        path: collect_row_counts(logs.table(path).read(), "k")
        for path in logs.table_paths()
    } == {
        "db/s/lines": {("other",): 1, (None,): 1},
        "db/s/notes": {("other",): 1},
        "db/s/orders": {("other",): 1},
    }
    assert data_files(unaffected_partition) == files_before
