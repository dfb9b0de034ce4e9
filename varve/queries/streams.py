"""Streaming queries that process all of the mill's available staged files and logs, then stop."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from varve.functions.conversions import to_decimal
from varve.functions.events import EVENT_ID, OP
from varve.operators.frames import align_columns
from varve.queries.mill import (
    DEPOT_STOCK,
    LINES,
    LOGGED_TABLES,
    ORDERS,
    SCANS,
    MillTable,
    WorkingLake,
    read_zone_contents,
)
from varve.sources.event_log import EventLog
from varve.sources.storage import Location
from varve.streaming.current import CurrentStateTable, CurrentTotals
from varve.streaming.dedup import DeduplicatedLog
from varve.streaming.files import stream_into_current_table, stream_into_logs
from varve.streaming.history import HistoryTable
from varve.streaming.monitoring import ReplicationMonitor
from varve.streaming.runner import StreamRun

# Maximum fraction of the backlog to process in one micro-batch.
_BATCH_FRACTION = 0.6


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the staged files of all tables as a stream, and return the logs."""
    lake = WorkingLake(spark, data_dir).restore(files_under="")
    stream_into_logs(
        lake.staging,
        lake.logs,
        _create_stream_run(lake),
        _batch_bytes(lake.staging.root),
    )
    return read_zone_contents(lake.logs)


def stream_staging_to_current_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream staged depot stock files directly into a current-state table."""
    lake = WorkingLake(spark, data_dir).restore(files_under=DEPOT_STOCK.path)
    table = CurrentStateTable(lake.folder / "current", DEPOT_STOCK.keys)
    batch_bytes = _batch_bytes(lake.staging.root)
    stream_into_current_table(
        lake.staging, DEPOT_STOCK.path, table, _create_stream_run(lake), batch_bytes
    )
    return align_columns(table.read(), [*DEPOT_STOCK.columns, *EVENT_ID])


def stream_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order log and keep the latest row per order; older events cannot undo a delete."""
    lake = WorkingLake(spark, data_dir).restore(logs=[ORDERS])
    table = CurrentStateTable(lake.folder / "current", ORDERS.keys)
    _create_stream_run(lake).follow(_read_log_stream(lake, ORDERS), table.apply)
    return align_columns(table.read(), ORDERS.log_columns)


def stream_status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the count and total quantity of current orders per plant and status."""
    lake = WorkingLake(spark, data_dir).restore(logs=[ORDERS])
    group_columns = ["plant_cd", "status_cd"]
    quantity = (
        to_decimal(col("order_qty"), precision=10).cast("long").alias("total_qty")
    )
    totals = CurrentTotals(
        lake.folder / "totals", ORDERS.keys, group_columns, ["total_qty"]
    )
    orders_df = _read_log_stream(lake, ORDERS).select(
        *ORDERS.keys, *group_columns, quantity, OP, *EVENT_ID
    )
    _create_stream_run(lake).follow(orders_df, totals.apply)
    return totals.read().withColumnRenamed("row_count", "order_count")


def stream_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the SCD Type 2 history of order lines, handling out-of-order changes."""
    lake = WorkingLake(spark, data_dir).restore(logs=[LINES])
    table = HistoryTable(lake.folder / "history", LINES.keys)
    _create_stream_run(lake).follow(_read_log_stream(lake, LINES), table.apply)
    return align_columns(
        table.read(), [*LINES.columns, *EVENT_ID, "valid_from", "valid_to"]
    )


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each scan event to a second log exactly once, even if its file was re-ingested."""
    lake = WorkingLake(spark, data_dir).restore(logs=[SCANS])
    dedup_sink = DeduplicatedLog(
        EventLog(lake.folder / "clean"), EventLog(lake.folder / "unsequenced")
    )
    _create_stream_run(lake).follow(_read_log_stream(lake, SCANS), dedup_sink.apply)
    return align_columns(dedup_sink.log.read(), SCANS.log_columns)


def stream_hourly_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running hourly row counts for each log."""
    return _run_replication_monitor(spark, data_dir).hours().drop("first_event_at")


def stream_replication_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log's intervals of continuous replication; gaps between them are outages."""
    return _run_replication_monitor(spark, data_dir).stretches()


def _run_replication_monitor(spark: SparkSession, data_dir: str) -> ReplicationMonitor:
    lake = WorkingLake(spark, data_dir).restore(logs=LOGGED_TABLES)
    monitor = ReplicationMonitor(lake.folder / "hours")
    monitor.follow(
        {table.path: _read_log_stream(lake, table) for table in LOGGED_TABLES},
        _create_stream_run(lake),
    )
    return monitor


def _read_log_stream(lake: WorkingLake, table: MillTable) -> DataFrame:
    log = lake.logs.table(table.path)
    return log.stream(table.log_schema, _batch_bytes(log.location))


def _batch_bytes(backlog: Location) -> int:
    return int(backlog.size_bytes() * _BATCH_FRACTION)


def _create_stream_run(lake: WorkingLake) -> StreamRun:
    return StreamRun(lake.folder / "checkpoint")
