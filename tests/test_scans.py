"""Tests that scans of large tables are split into small tasks, even on a single core."""

import random
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import (
    read_column_by_file,
    make_event,
    max_partition_rows,
    make_log_df,
    collect_row_counts,
)
from varve.functions.events import LOG_COLUMNS, SNAPSHOT_DATE
from varve.queries.mill import ORDERS, WorkingLake

DAY = date(2024, 3, 7)
ROW_COUNT = 24_000


@pytest.fixture(autouse=True)
def one_core(spark):
    """Plan file splits as if for a single core, so that Spark uses the maximum split size."""
    spark.conf.set("spark.sql.files.minPartitionNum", 1)
    yield
    spark.conf.unset("spark.sql.files.minPartitionNum")


@pytest.fixture(scope="module")
def orders() -> pa.Table:
    """Return 24 MB of synthetic order events with random remarks."""
    rng = random.Random(0)
    rows = [
        make_event(str(n), "I", str(DAY), rng.randbytes(500).hex(), n, "f")
        for n in range(ROW_COUNT)
    ]
    table = pa.table(dict(zip(["order_no", "remark", *LOG_COLUMNS], zip(*rows))))
    downcast_fields = (
        f.with_type(pa.int32()) if f.type == pa.int64() else f for f in table.schema
    )
    return table.cast(pa.schema(downcast_fields))


def write(table: pa.Table, path: Path) -> None:
    """Write the table to a Parquet file with small row groups."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path, row_group_size=1_000)


def test_large_date_partition_is_read_in_small_tasks_in_caller_session(
    spark, log, orders
):
    partition_dir = Path(log.location.path) / "cdc_year=2024/cdc_month=3/cdc_day=7"
    write(
        orders.drop_columns(list(log.partition_columns)), partition_dir / "part.parquet"
    )
    conf_before = spark.conf.getAll
    log_df = log.read()
    assert log_df.count() == ROW_COUNT and max_partition_rows(log_df) < ROW_COUNT / 2
    assert log_df.sparkSession is spark and spark.conf.getAll == conf_before


def test_large_append_with_new_columns_is_read_in_small_tasks(spark, log, orders):
    log.append(make_log_df(spark, [make_event("old", "I", "2024-03-06")]))
    log.append(spark.createDataFrame(orders).coalesce(1), gathered=True)
    log_df = log.read()
    assert collect_row_counts(log_df, "k") == {("old",): 1, (None,): ROW_COUNT}
    assert max_partition_rows(log_df.dropna(subset="remark")) < ROW_COUNT / 2


def test_exported_snapshots_are_restored_in_small_tasks(spark, tmp_path, orders):
    order_snapshots = orders.append_column(SNAPSHOT_DATE, pa.array([DAY] * ROW_COUNT))
    write(order_snapshots, tmp_path / "order_snapshots.parquet")
    lake = WorkingLake(spark, str(tmp_path)).restore(snapshots=[ORDERS])
    table_dir = lake.snapshots.table(ORDERS.path).location.qualified.removeprefix(
        "file:"
    )
    rows_per_file = list(map(len, read_column_by_file(table_dir, "order_no")))
    assert sum(rows_per_file) == ROW_COUNT and max(rows_per_file) < ROW_COUNT / 2


def test_exported_log_is_restored_in_small_tasks(spark, tmp_path, orders):
    write(orders, tmp_path / "order_log.parquet")
    lake = WorkingLake(spark, str(tmp_path)).restore(logs=[ORDERS])
    table_dir = lake.logs.table(ORDERS.path).location.qualified.removeprefix("file:")
    rows_per_file = list(map(len, read_column_by_file(table_dir, "order_no")))
    assert sum(rows_per_file) == ROW_COUNT and max(rows_per_file) < ROW_COUNT / 2


def test_log_in_one_large_row_group_is_restored_in_small_tasks(
    spark, tmp_path, orders, monkeypatch
):
    monkeypatch.setattr("varve.operators.skew.SORTED_ROWS_PER_TASK", 200, raising=False)
    orders_with_duplicates = orders.take([*range(500), *[0] * 500])
    write(orders_with_duplicates, tmp_path / "order_log.parquet")
    lake = WorkingLake(spark, str(tmp_path)).restore(logs=[ORDERS])
    log = lake.logs.table(ORDERS.path)
    sequences_by_file = read_column_by_file(
        log.location.qualified.removeprefix("file:"), "cdc_file_seq"
    )
    assert all(
        len(sequences) <= 300 and sequences == sorted(sequences)
        for sequences in sequences_by_file
    )
    assert collect_row_counts(log.read(), *ORDERS.log_columns) == collect_row_counts(
        lake.export.log(ORDERS)
    )


def test_snapshots_in_one_large_row_group_are_restored_in_small_tasks(
    spark, tmp_path, orders, monkeypatch
):
    monkeypatch.setattr("varve.operators.skew.SORTED_ROWS_PER_TASK", 200, raising=False)
    dates = pa.array([DAY, DAY, DAY, date(2024, 3, 8)] * 250)
    order_snapshots = orders[: len(dates)].append_column(SNAPSHOT_DATE, dates)
    write(order_snapshots, tmp_path / "order_snapshots.parquet")
    lake = WorkingLake(spark, str(tmp_path)).restore(snapshots=[ORDERS])
    store = lake.snapshots.table(ORDERS.path)
    keys_by_file = read_column_by_file(
        store.location.qualified.removeprefix("file:"), "order_no"
    )
    assert max(map(len, keys_by_file)) <= 300 and len(keys_by_file) <= 6
    assert collect_row_counts(
        store.read(), *ORDERS.snapshot_columns
    ) == collect_row_counts(lake.export.snapshots(ORDERS))
