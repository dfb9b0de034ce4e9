"""Queries that build the mill's nightly snapshots in each supported mode."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import create_map, lit, try_element_at

from varve.functions.events import (
    DELETE,
    EVENT_ID,
    INSERT,
    LOAD,
    OP,
    SNAPSHOT_DATE,
    UPDATE,
)
from varve.operators.frames import align_columns
from varve.operators.snapshots import apply_changes
from varve.plans.snapshot import (
    DEFAULT_OPTIONS,
    SnapshotOptions,
    backfill,
    catch_up,
    snapshot_table,
    snapshot_zone,
)
from varve.queries.mill import (
    LINES,
    LOGGED_TABLES,
    ORDERS,
    RUN_DATE,
    SCANS,
    YESTERDAY,
    MillTable,
    WorkingLake,
    read_zone_contents,
)
from varve.sources.snapshot_store import SnapshotStore

_OVERLAP_OPTIONS = SnapshotOptions(overlap_days=1)

_EVENTS_SCHEMA = (
    "user_id bigint, event_id bigint, ts timestamp_ntz, event_type string, value double, "
    "props string"
)
_OP_BY_EVENT_TYPE = {
    "signup": INSERT,
    "click": LOAD,
    "purchase": UPDATE,
    "view": UPDATE,
    "error": DELETE,
}


def event_log_to_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot every logged table in the appropriate mode and return the new snapshots."""
    lake = WorkingLake(spark, data_dir).restore(
        logs=LOGGED_TABLES, snapshots=LOGGED_TABLES
    )
    snapshot_zone(lake.logs, lake.snapshots, lake.registry(), RUN_DATE)
    return read_zone_contents(lake.snapshots, [RUN_DATE])


def snapshot_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild orders from the full log, keeping the latest row per key and dropping deleted keys."""
    return _build_run_date_snapshot(
        WorkingLake(spark, data_dir).restore(logs=[ORDERS]), ORDERS
    )


def snapshot_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot order lines by composite key, rebuilding if yesterday's snapshot is missing."""
    return _build_run_date_snapshot(
        _restore_lake_with_history(spark, data_dir, LINES), LINES
    )


def snapshot_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot orders incrementally, using only yesterday's snapshot and today's events."""
    return _build_run_date_snapshot(
        _restore_lake_with_history(spark, data_dir, ORDERS), ORDERS
    )


def snapshot_incremental_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot orders incrementally, including yesterday's events that arrived after its run."""
    return _build_run_date_snapshot(
        _restore_lake_with_history(spark, data_dir, ORDERS), ORDERS, _OVERLAP_OPTIONS
    )


def snapshot_unkeyed_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the unkeyed scans table from the full log, keeping every row that is not a delete."""
    return _build_run_date_snapshot(
        WorkingLake(spark, data_dir).restore(logs=[SCANS]), SCANS
    )


def snapshot_unkeyed_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot scans by appending today's events to yesterday's snapshot."""
    return _build_run_date_snapshot(
        _restore_lake_with_history(spark, data_dir, SCANS), SCANS
    )


def snapshot_unkeyed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot scans by appending yesterday's and today's events, deduplicated by event ID."""
    return _build_run_date_snapshot(
        _restore_lake_with_history(spark, data_dir, SCANS), SCANS, _OVERLAP_OPTIONS
    )


def snapshot_from_latest_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild order lines from the latest full load onward to drop lines deleted in an outage."""
    lake = WorkingLake(spark, data_dir).restore(logs=[LINES])
    return _build_run_date_snapshot(
        lake, LINES, SnapshotOptions(from_latest_reload=True)
    )


def snapshot_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun yesterday's orders snapshot and return all snapshots in the store."""
    lake = _restore_lake_with_history(spark, data_dir, ORDERS)
    store = _run_snapshot(
        lake, ORDERS, YESTERDAY, SnapshotOptions(skip_later_days=True)
    )
    return align_columns(store.read(), ORDERS.snapshot_columns)


def snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an orders snapshot for every day in the log's date range."""
    lake = WorkingLake(spark, data_dir).restore(logs=[ORDERS])
    store = lake.snapshots.table(ORDERS.path)
    backfill(lake.logs.table(ORDERS.path), store, ORDERS.keys)
    return align_columns(
        store.read(), [SNAPSHOT_DATE, "order_no", "status_cd", "order_qty", *EVENT_ID]
    )


def snapshot_catch_up_missed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll the latest order lines snapshot forward to catch up on missed nightly runs."""
    lake = _restore_lake_with_history(spark, data_dir, LINES)
    store = lake.snapshots.table(LINES.path)
    dates = catch_up(lake.logs.table(LINES.path), store, LINES.keys, RUN_DATE)
    return align_columns(
        store.read(dates), [SNAPSHOT_DATE, *LINES.columns, OP, *EVENT_ID]
    )


def snapshot_of_typed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot a user events table with a typed key and a custom op mapping and sort order."""
    lake = WorkingLake(spark, data_dir)
    events_df = lake.export.table("events", _EVENTS_SCHEMA).dropna(subset="ts")
    op_map = create_map(
        *(lit(item) for pair in _OP_BY_EVENT_TYPE.items() for item in pair)
    )
    changes_df = events_df.withColumn(OP, try_element_at(op_map, "event_type"))
    snapshot_df = apply_changes(
        changes_df, ["user_id"], ["ts", "event_id", "event_type", "value", "props"]
    )

    snapshot_date = events_df.agg(F.max("ts").cast("date")).first()[0] or RUN_DATE
    store = lake.snapshots.table("events")
    store.write(snapshot_df, snapshot_date, ["user_id"])
    return store.read()


def event_log_day_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only today's partition of the orders event log."""
    lake = WorkingLake(spark, data_dir).restore(logs=[ORDERS])
    return align_columns(
        lake.logs.table(ORDERS.path).read([RUN_DATE]), ORDERS.log_columns
    )


def snapshot_previous_day_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only yesterday's partition of the orders snapshot store."""
    lake = WorkingLake(spark, data_dir).restore(snapshots=[ORDERS])
    return align_columns(
        lake.snapshots.table(ORDERS.path).state_on(YESTERDAY), ORDERS.snapshot_columns
    )


def _restore_lake_with_history(
    spark: SparkSession, data_dir: str, table: MillTable
) -> WorkingLake:
    return WorkingLake(spark, data_dir).restore(logs=[table], snapshots=[table])


def _run_snapshot(
    lake: WorkingLake, table: MillTable, run_date: date, options: SnapshotOptions
) -> SnapshotStore:
    store = lake.snapshots.table(table.path)
    snapshot_table(lake.logs.table(table.path), store, table.keys, run_date, options)
    return store


def _build_run_date_snapshot(
    lake: WorkingLake, table: MillTable, options: SnapshotOptions = DEFAULT_OPTIONS
) -> DataFrame:
    return align_columns(
        _run_snapshot(lake, table, RUN_DATE, options).read([RUN_DATE]),
        table.snapshot_columns,
    )
