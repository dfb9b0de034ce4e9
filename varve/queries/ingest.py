"""Ingestion of the mill's staged files into its event logs."""

from collections.abc import Iterator
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    isnotnull,
    lit,
    zeroifnull,
)

from varve.functions.csv_text import record_count
from varve.functions.events import (
    EVENT_ID,
    FILENAME,
    OP,
    SNAPSHOT_DATE,
    event_date,
    is_live,
)
from varve.functions.file_names import CHANGE, FULL_LOAD, INVALID
from varve.functions.lake_paths import path_relative_to
from varve.operators.frames import align_columns, union_by_name, add_missing_columns
from varve.operators.log_audit import rows_per_file
from varve.operators.manifest import filter_valid_files
from varve.operators.skew import lookup_join
from varve.operators.staging_audit import resent_files
from varve.plans.daily import run_day
from varve.plans.erasure import erase_subject
from varve.plans.ingest import ingest, ingest_run
from varve.plans.maintenance import retract_files
from varve.plans.parallel import for_each_table
from varve.plans.restate import restate
from varve.plans.snapshot import snapshot_table
from varve.plans.sweep import sweep
from varve.queries.mill import (
    LOGGED_TABLES,
    ORDERS,
    RUN_DATE,
    SCANS,
    STORE_STOCK,
    STYLES,
    TOMORROW,
    MillTable,
    WorkingLake,
    read_zone_contents,
)
from varve.sources.bar_list import BLOCKED_COLUMN
from varve.sources.scratch import materialize

LAST_INGEST = datetime(2024, 1, 1, 14)
ERASED_BUYER = "B0000"


def staging_to_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the staged files of every table into empty logs, and return those logs."""
    lake = WorkingLake(spark, data_dir).restore(files_under="")
    ingest(lake.staging, lake.logs)
    return read_zone_contents(lake.logs)


def daily_lake_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest into the existing logs, snapshot every table, and return the new snapshots."""
    lake = WorkingLake(spark, data_dir).restore("", LOGGED_TABLES, LOGGED_TABLES)
    run_day(lake.staging, lake.logs, lake.snapshots, lake.registry(), RUN_DATE)
    snapshot_rows = read_zone_contents(lake.snapshots, [RUN_DATE])
    return snapshot_rows.select("table_path", OP, *EVENT_ID, SNAPSHOT_DATE, "cells")


def ingest_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the style master's full-load segments with op ``L`` and lineage columns."""
    return _ingest_and_read_log(WorkingLake(spark, data_dir), STYLES, FULL_LOAD)


def ingest_change_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the store stock CDC files, whose headers vary between files."""
    return _ingest_and_read_log(WorkingLake(spark, data_dir), STORE_STOCK, CHANGE)


def ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume ingestion with some files fully or partially loaded, and reconcile row counts per file."""
    lake = WorkingLake(spark, data_dir).restore(files_under="", logs=LOGGED_TABLES)
    ingest(lake.staging, lake.logs)

    table_paths = {*lake.logs.table_paths(), *(table.path for table in LOGGED_TABLES)}
    updated_logs = {
        path: lake.logs.table(path).read_system_columns()
        for path in sorted(table_paths)
    }
    before = rows_per_file(lake.export.logs()).withColumnRenamed("count", "rows_before")
    after = rows_per_file(updated_logs).withColumnRenamed("count", "rows_after")
    join_keys = ["file_path", "table_path"]
    rows_added = col("rows_after") - col("rows_before")
    return (
        filter_valid_files(lake.export.manifest())
        .select(*join_keys, record_count(col("file_text")).alias("record_count"))
        .join(before, join_keys, "left")
        .join(after, join_keys, "left")
        .fillna(0)
        .select(
            *join_keys,
            "record_count",
            "rows_before",
            rows_added.alias("rows_added"),
            "rows_after",
        )
    )


def ingest_during_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two ingests and a snapshot concurrently while the afternoon's files are still arriving.

    A final ingest picks up any remaining files. The returned logs contain each record exactly
    once, regardless of how the jobs interleaved. The snapshot uses the scans table, which retains
    all live rows, so ``half_seen`` can flag the rows of any file it read only partially.
    """
    lake = WorkingLake(spark, data_dir)
    files = lake.export.staged_files()
    has_arrived = col("arrived_at") <= lit(LAST_INGEST.isoformat()).cast(
        "timestamp_ntz"
    )
    lake.staging.root.make_folder()
    lake.staging.restore(files.filter(has_arrived))
    jobs = {
        "delivery": lambda: lake.staging.restore(files.filter(~has_arrived)),
        "first ingest": lambda: ingest(lake.staging, lake.logs),
        "second ingest and snapshot": lambda: _ingest_and_snapshot(lake, SCANS),
    }
    for_each_table(spark, jobs, lambda name: jobs[name]()).or_raise()
    ingest(lake.staging, lake.logs)

    snapshot_counts, log_counts = (
        zone.table(SCANS.path)
        .read_system_columns()
        .filter(is_live())
        .groupBy(FILENAME)
        .count()
        for zone in (lake.snapshots, lake.logs)
    )
    partially_read_files = materialize(snapshot_counts.subtract(log_counts))
    log_rows = lookup_join(
        read_zone_contents(lake.logs), partially_read_files, [FILENAME], "left"
    )
    return log_rows.withColumn("half_seen", isnotnull("count")).drop("count")


def onboard_new_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial event log and snapshot for the store stock table from its staged files."""
    lake = WorkingLake(spark, data_dir).restore(files_under=STORE_STOCK.path)
    return _ingest_and_snapshot(lake, STORE_STOCK)


def snapshot_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate the ``ship_mode`` column, present only in newer order files, to the snapshot."""
    lake = WorkingLake(spark, data_dir).restore(files_under=ORDERS.path, logs=[ORDERS])
    evolved = replace(ORDERS, columns=(*ORDERS.columns, "ship_mode"))
    return _ingest_and_snapshot(lake, evolved).select(
        *evolved.columns, OP, *EVENT_ID, SNAPSHOT_DATE
    )


def late_file_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate existing snapshots with late-arriving order files and return the corrections."""
    lake = WorkingLake(spark, data_dir).restore(ORDERS.path, [ORDERS], [ORDERS])
    return restate(lake.staging, lake.logs, lake.snapshots, ORDERS.path, ORDERS.keys)


def resent_file_retraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the store stock files, retract duplicate deliveries, and return the log."""
    lake = WorkingLake(spark, data_dir).restore(files_under=STORE_STOCK.path)
    ingest(lake.staging, lake.logs)
    log = lake.logs.table(STORE_STOCK.path)
    snapshot_store = lake.snapshots.table(STORE_STOCK.path)
    retract_files(
        log, snapshot_store, STORE_STOCK.keys, resent_files(lake.staging.contents())
    )
    return align_columns(log.read(), STORE_STOCK.log_columns)


def staging_archive_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest files that arrived before the run date, clean up staging, and report final file paths."""
    lake = WorkingLake(spark, data_dir).restore(logs=LOGGED_TABLES)
    files = union_by_name([lake.export.staged_files(), lake.export.uploads()])
    is_before_run_date = col("arrived_at") < lit(RUN_DATE).cast("timestamp_ntz")
    lake.staging.root.make_folder()
    lake.staging.restore(files.filter(is_before_run_date), order="piece_no")
    ingest(lake.staging, lake.logs)
    lake.staging.restore(files.filter(~is_before_run_date), order="piece_no")

    report = sweep(
        lake.staging, lake.logs, f"{lake.folder}/archive", f"{lake.folder}/quarantine"
    )
    store_uri = concat(
        lit("store://"), path_relative_to(lake.folder.qualified, col("final_path"))
    )
    return report.withColumn("final_path", coalesce(store_uri, "final_path"))


def lake_wide_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase one buyer across the lake, ingest all staged files, and reconcile row counts per date."""
    lake = WorkingLake(spark, data_dir).restore("", LOGGED_TABLES, LOGGED_TABLES)
    counts = [materialize(union_by_name(_count_stored_rows(lake, "rows_before")))]
    zones = lake.staging, lake.logs, lake.snapshots
    counts.append(
        erase_subject(*zones, column="buyer_cd", value=ERASED_BUYER, link="order_no")
    )

    with ingest_run(lake.staging.listing(), lake.staging, lake.logs) as run:

        def count_blocked_and_append(path: str) -> DataFrame:
            flagged_events = lake.logs.barred.mark(run.backlog.events(path))
            per_day = flagged_events.groupBy(
                *_location_columns(path, "log", event_date())
            )
            run.append(path)
            return materialize(
                per_day.agg(count_if(BLOCKED_COLUMN).alias("records_blocked"))
            )

        results = for_each_table(
            spark, run.backlog.table_paths, count_blocked_and_append
        )
    counts += [*results.or_raise().values(), *_count_stored_rows(lake, "rows_after")]

    metrics = ["rows_before", "rows_removed", "records_blocked", "rows_after"]
    before, removed, blocked, after = (
        zeroifnull(F.sum(col(metric).cast("long"))).alias(metric) for metric in metrics
    )
    grouped = add_missing_columns(union_by_name(counts), metrics).groupBy(
        "table_path", "zone", "lake_date"
    )
    return grouped.agg(
        before, removed, blocked, (after - before + removed).alias("rows_added"), after
    )


def _count_stored_rows(lake: WorkingLake, count_column: str) -> Iterator[DataFrame]:
    """Yield row counts by date for each table in the log and snapshot zones."""
    for zone_name, zone in {"log": lake.logs, "snapshot": lake.snapshots}.items():
        for path in zone.table_paths() or [ORDERS.path]:
            table = zone.table(path)
            per_day = table.read_system_columns().groupBy(
                *_location_columns(path, zone_name, table.row_date())
            )
            yield per_day.agg(count("*").alias(count_column))


def _location_columns(table_path: str, zone: str, day: Column) -> list[Column]:
    literal_columns = [lit(table_path).alias("table_path"), lit(zone).alias("zone")]
    return [*literal_columns, day.alias("lake_date")]


def _ingest_and_read_log(
    lake: WorkingLake, table: MillTable, file_kind: str
) -> DataFrame:
    lake.restore(files_under=table.path)
    ingest(lake.staging, lake.logs, under=table.path, kinds=[file_kind, INVALID])
    return align_columns(lake.logs.table(table.path).read(), table.log_columns)


def _ingest_and_snapshot(lake: WorkingLake, table: MillTable) -> DataFrame:
    ingest(lake.staging, lake.logs)
    snapshot_store = lake.snapshots.table(table.path)
    snapshot_table(lake.logs.table(table.path), snapshot_store, table.keys, TOMORROW)
    return align_columns(snapshot_store.read([TOMORROW]), table.snapshot_columns)
