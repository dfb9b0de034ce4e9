"""Maintenance jobs and storage reports for the mill's data lake."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from varve.operators import inventory
from varve.operators.frames import align_columns, union_by_name
from varve.operators.log_audit import summarize_storage_by_day
from varve.operators.repair import repair_shifted_columns
from varve.plans.maintenance import apply_retention, compact, purge_deleted_keys
from varve.plans.parallel import for_each_table
from varve.plans.publish import publish_sample
from varve.queries.mill import (
    LOG_ROOT,
    LOGGED_TABLES,
    ORDERS,
    RUN_DATE,
    SNAPSHOT_ROOT,
    YESTERDAY,
    LakeExport,
    WorkingLake,
)

RETENTION_HORIZON = date(2023, 12, 18)
PURGE_BEFORE = date(2023, 12, 25)
FORECAST_DATE = date(2024, 1, 31)
SAMPLE_FRACTION = 0.1


def event_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the three event logs in place and report row and file counts per daily partition."""
    lake = WorkingLake(spark, data_dir).restore(logs=LOGGED_TABLES)
    logs = {table.path: lake.logs.table(table.path) for table in LOGGED_TABLES}
    for_each_table(spark, logs, lambda path: compact(logs[path])).or_raise()

    join_keys = ["table_path", "event_date"]
    before = summarize_storage_by_day(lake.export.logs()).select(
        *join_keys, col("rows").alias("rows_before")
    )
    after = summarize_storage_by_day(
        {path: log.read_system_columns() for path, log in logs.items()}
    )
    after = after.withColumnsRenamed(
        {"rows": "rows_after", "data_files": "files_written"}
    )
    return before.join(after, join_keys, "left")


def event_log_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce order events before the retention cutoff to the latest per key and return the log."""
    log = WorkingLake(spark, data_dir).restore(logs=[ORDERS]).logs.table(ORDERS.path)
    apply_retention(log, ORDERS.keys, RETENTION_HORIZON)
    return align_columns(log.read(), ORDERS.log_columns)


def deleted_key_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge orders deleted before ``PURGE_BEFORE`` from the log and snapshots, and list them."""
    lake = WorkingLake(spark, data_dir).restore(logs=[ORDERS], snapshots=[ORDERS])
    log = lake.logs.table(ORDERS.path)
    snapshot_store = lake.snapshots.table(ORDERS.path)
    return purge_deleted_keys(log, snapshot_store, ORDERS.keys, PURGE_BEFORE)


def legacy_log_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair shifted columns in the annex's order log, whose legacy ingest mapped fields by position."""
    log = LakeExport(spark, data_dir).table("legacy_order_log", ORDERS.log_schema)
    return repair_shifted_columns(log)


def key_consistent_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a test lake with the full history of a 10% sample of orders and count rows per order."""
    lake = WorkingLake(spark, data_dir)
    publish_sample(lake.export.logs(), lake.logs, ORDERS.keys, SAMPLE_FRACTION)
    sampled_logs = {
        f"{table.export}_rows": lake.logs.table(table.path) for table in LOGGED_TABLES
    }
    rows = union_by_name(
        align_columns(log.read(), ORDERS.keys).withColumn(name, lit(1))
        for name, log in sampled_logs.items()
    )
    return rows.groupBy(*ORDERS.keys).agg(
        *(count(name).alias(name) for name in sampled_logs)
    )


def event_log_table_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables in the event-log zone with their size, date range and snapshot folder."""
    return inventory.log_tables(
        LakeExport(spark, data_dir).inventory(), LOG_ROOT, SNAPSHOT_ROOT
    )


def snapshot_run_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose between an incremental snapshot and a full rebuild for each table on the run date."""
    listing = LakeExport(spark, data_dir).inventory()
    return inventory.run_plan(listing, LOG_ROOT, SNAPSHOT_ROOT, RUN_DATE)


def small_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List log partitions where repeated appends left more files than the data size requires."""
    return inventory.fragmented_folders(
        LakeExport(spark, data_dir).inventory(), LOG_ROOT
    )


def snapshot_calendar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dates for which a table's snapshot is missing or was appended more than once."""
    return inventory.calendar_gaps(
        LakeExport(spark, data_dir).inventory(), SNAPSHOT_ROOT, YESTERDAY
    )


def snapshot_retention_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which daily snapshots to retain or expire, and the storage each one uses."""
    return inventory.retention_verdicts(
        LakeExport(spark, data_dir).inventory(), SNAPSHOT_ROOT
    )


def snapshot_growth_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each table's snapshot growth rate and its size on ``FORECAST_DATE``."""
    listing = LakeExport(spark, data_dir).inventory()
    return inventory.growth_forecast(listing, SNAPSHOT_ROOT, FORECAST_DATE)


def failed_write_leftovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orphan files from failed writes: temporary, empty or in an invalid partition."""
    return inventory.leftovers(
        LakeExport(spark, data_dir).inventory(), LOG_ROOT, SNAPSHOT_ROOT
    )
