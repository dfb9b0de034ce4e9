"""Downstream tables and change feeds derived from the mill's event logs."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from varve.functions.conversions import to_date, to_decimal, to_int
from varve.functions.events import (
    DAY_COLUMNS,
    SNAPSHOT,
    SNAPSHOT_DATE,
    event_date,
    has_op,
)
from varve.operators import compare, history, parents
from varve.operators.newest import get_latest_sequences
from varve.operators.renumbering import resolve_final_keys
from varve.operators.snapshots import replay_log, compute_net_rows, get_state_as_of
from varve.plans.publish import merge_changes, publish_typed
from varve.queries.mill import (
    LINES,
    ORDERS,
    RUN_DATE,
    SCANS,
    YESTERDAY,
    LakeExport,
    WorkingLake,
)

RESTORE_POINT = datetime(2023, 12, 15, 12)

_ORDER_CONVERSIONS = {
    "order_qty": to_int,
    "unit_price": partial(to_decimal, precision=10, scale=2),
    "due_date": to_date,
}


def latest_seq_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line's latest sequence, the high-water mark a new change must exceed."""
    return get_latest_sequences(LakeExport(spark, data_dir).log(LINES), LINES.keys)


def snapshot_as_of_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the orders table at a point in time between two nightly snapshots."""
    log = LakeExport(spark, data_dir).log(ORDERS)
    return get_state_as_of(log, ORDERS.keys, RESTORE_POINT).drop(*DAY_COLUMNS)


def row_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each order with its validity interval (SCD Type 2)."""
    lake = WorkingLake(spark, data_dir)
    versions = history.version_history(lake.export.log(ORDERS), ORDERS.keys)
    return lake.result_table("order_history").replace(versions)


def daily_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net insert, update or delete per order and day, for daily batch consumers."""
    return history.net_changes_by_day(
        LakeExport(spark, data_dir).log(ORDERS), ORDERS.keys
    )


def column_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new values for every column-level change to an order."""
    return history.column_changes(LakeExport(spark, data_dir).log(ORDERS), ORDERS.keys)


def deleted_row_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last known values of orders excluded from snapshots by a delete or unknown op."""
    return history.hidden_rows(LakeExport(spark, data_dir).log(ORDERS), ORDERS.keys)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders added, removed or changed between the last two stored snapshots."""
    export = LakeExport(spark, data_dir)
    old, new = (
        _read_order_snapshot(export, day) for day in (date(2023, 12, 30), YESTERDAY)
    )
    return compare.diff_snapshots(old, new, ORDERS.keys)


def current_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge two days of order changes into yesterday's table and return each key's merge action."""
    lake = WorkingLake(spark, data_dir)
    target = lake.result_table("current_orders")
    target.replace(_read_order_snapshot(lake.export, YESTERDAY))
    changes = lake.export.log(ORDERS).filter(event_date().between(YESTERDAY, RUN_DATE))
    return merge_changes(target, changes, ORDERS.keys)


def typed_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current orders with typed columns, quarantining values that fail to cast."""
    lake = WorkingLake(spark, data_dir)
    orders = replay_log(lake.export.log(ORDERS), ORDERS.keys).select(*ORDERS.columns)
    target = lake.result_table("typed_orders")
    publish_typed(
        orders,
        ORDERS.keys,
        _ORDER_CONVERSIONS,
        target,
        lake.result_table("rejected_values"),
    )
    return target.read().drop("rejected")


def lines_with_orders_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join current order lines to their orders, flagging lines whose order is deleted or unknown."""
    export = LakeExport(spark, data_dir)
    return parents.with_current_parent(
        export.log(LINES),
        LINES.keys,
        export.log(ORDERS),
        ORDERS.keys,
        ["buyer_cd", "plant_cd", "status_cd"],
    )


def scans_with_order_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each bundle scan to its order's version as of the time the scan was replicated."""
    export = LakeExport(spark, data_dir)
    scans = parents.with_parent_as_of(
        export.log(SCANS),
        ["order_no", "bundle_no", "station_cd"],
        export.log(ORDERS),
        ORDERS.keys,
        ["status_cd", "plant_cd"],
    )
    return scans.withColumnRenamed("parent_seq", "order_seq")


def unkeyed_net_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scans that remain after applying deletes matched on all data columns."""
    return compute_net_rows(LakeExport(spark, data_dir).log(SCANS))


def renumbered_key_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each renumbered order to its final order number, following chains of any length."""
    final_keys = resolve_final_keys(
        LakeExport(spark, data_dir).log(ORDERS), "order_no", "former_no"
    )
    return final_keys.withColumnsRenamed(
        {"old_key": "old_order_no", "final_key": "final_order_no"}
    )


def _read_order_snapshot(export: LakeExport, day: date) -> DataFrame:
    return export.snapshots(ORDERS).filter(
        (col(SNAPSHOT_DATE) == day) & has_op(SNAPSHOT)
    )
