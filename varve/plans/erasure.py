"""Permanently erase a data subject, such as a customer, from every table in the lake."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from varve.functions.events import CHANGE_ORDER
from varve.operators.frames import (
    collect_distinct_values,
    listed,
    create_empty_df,
    union_by_name,
)
from varve.plans.backlog import Backlog, backlog_of
from varve.plans.parallel import MAX_CONCURRENT_TABLES, for_each_table
from varve.sources.bar_list import Blocklist
from varve.sources.dated_table import DatePartitionedTable
from varve.sources.leftovers import scrub_orphan_files
from varve.sources.scratch import materialize
from varve.sources.staging import StagingZone
from varve.sources.zones import LogZone, SnapshotZone

_REPORT_SCHEMA = "table_path string, zone string, lake_date date, rows_removed long"


def erase_subject(
    staging: StagingZone,
    logs: LogZone,
    snapshots: SnapshotZone,
    column: str,
    value: str,
    link: str,
    tables_at_once: int = MAX_CONCURRENT_TABLES,
) -> DataFrame:
    """Delete rows where ``column`` equals ``value``, and all rows that share their ``link`` key.

    For example, linking a buyer on order number deletes their orders, order lines and scans.
    The value and its linked keys, including those in staged files, are first added to the
    blocklist that every ingest applies. The affected date partitions are then rewritten.
    Rerunning completes an interrupted run and also blocks linked keys that have arrived since.
    Staged files are not modified.

    Returns ``rows_removed`` by ``table_path``, ``zone`` and ``lake_date``.
    """
    spark = logs.spark

    def list_stored_tables() -> list[str]:
        return sorted({*logs.table_paths(), *snapshots.table_paths()})

    logs.barred.add(listed(spark, column, [value]))
    with backlog_of(staging, staging.listing()) as backlog:

        def block_linked_keys(path: str) -> None:
            log = logs.table(path)
            store = snapshots.table(path)
            with log.exclusive_lock(), store.lock():
                linked_key_dfs = [
                    df.filter(col(column) == value).select(link)
                    for df in (
                        log.read(),
                        store.read(),
                        *_iter_staged_events(backlog, path),
                    )
                    if {column, link} <= set(df.columns)
                ]
                if linked_key_dfs:
                    logs.barred.add(union_by_name(linked_key_dfs))

        table_paths = sorted({*list_stored_tables(), *backlog.table_paths})
        for_each_table(spark, table_paths, block_linked_keys, tables_at_once).or_raise()

    def erase_from_table(path: str) -> DataFrame:
        log = logs.table(path)
        store = snapshots.table(path)
        with log.exclusive_lock(), store.lock():
            counts_by_zone = {
                "snapshot": _remove_blocked_rows(store, logs.barred, order=[link]),
                "log": _remove_blocked_rows(log, logs.barred, order=CHANGE_ORDER),
            }
            for table in (store, log):
                scrub_orphan_files(table, sorted({link, column}), logs.barred.matching)
        return union_by_name(
            df.withColumns({"table_path": lit(path), "zone": lit(zone)})
            for zone, df in counts_by_zone.items()
        )

    reports = for_each_table(
        spark, list_stored_tables(), erase_from_table, tables_at_once
    ).or_raise()
    return union_by_name(
        [create_empty_df(spark, StructType.fromDDL(_REPORT_SCHEMA)), *reports.values()]
    )


def _iter_staged_events(backlog: Backlog, table_path: str) -> Iterator[DataFrame]:
    if table_path in backlog.table_paths:
        yield backlog.events(table_path)


def _remove_blocked_rows(
    table: DatePartitionedTable, blocklist: Blocklist, order: Sequence[str]
) -> DataFrame:
    df = table.read()
    partition_date = table.row_date()
    blocked_by_date = blocklist.matching(df).groupBy(partition_date.alias("lake_date"))
    removed_counts = materialize(blocked_by_date.agg(count("*").alias("rows_removed")))
    if dates := collect_distinct_values(removed_counts, "lake_date"):
        retained_df = blocklist.admit(df.filter(partition_date.isin(dates)))
        table.rewrite(
            retained_df, dates, [name for name in order if name in df.columns]
        )
    return removed_counts
