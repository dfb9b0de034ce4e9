"""The garment mill's data lake: table definitions, its export, and restored working copies."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length

from varve.functions.events import (
    LOG_COLUMNS,
    LOG_SCHEMA,
    SNAPSHOT_DATE,
    SNAPSHOT_SCHEMA,
    SYSTEM_COLUMNS,
    cells,
    source_columns,
)
from varve.operators.frames import collect_distinct_values, union_logs
from varve.operators.manifest import parse_file_paths
from varve.operators.skew import repartition_for_sort, lookup_join
from varve.plans.parallel import for_each_table
from varve.sources.registry import REGISTRY_COLUMNS, read_registry, write_registry
from varve.sources.scans import read_events
from varve.sources.scratch import scratch_folder
from varve.sources.staging import StagingZone
from varve.sources.versioned import VersionedTable
from varve.sources.zones import LogZone, SnapshotZone

STAGING_ROOT = "store://staging"
LOG_ROOT = "store://event-log"
SNAPSHOT_ROOT = "store://snapshot"

RUN_DATE = date(2024, 1, 1)
YESTERDAY = date(2023, 12, 31)
TOMORROW = date(2024, 1, 2)


@dataclass(frozen=True)
class MillTable:
    """A replicated table. If it has an event log, ``export`` is the prefix of its export names."""

    path: str
    columns: tuple[str, ...]
    keys: tuple[str, ...] = ()
    export: str | None = None

    @property
    def log_columns(self) -> list[str]:
        """The column names of the table's event log."""
        return [*self.columns, *LOG_COLUMNS]

    @property
    def snapshot_columns(self) -> list[str]:
        """The column names of the table's snapshots."""
        return [*self.columns, *SYSTEM_COLUMNS]

    @property
    def log_schema(self) -> str:
        """The schema of the table's event log, as a DDL string."""
        return f"{_string_schema(self.columns)}, {LOG_SCHEMA}"


ORDERS = MillTable(
    "MILL/PLAN/WORK_ORDER",
    (
        "order_no",
        "buyer_cd",
        "plant_cd",
        "status_cd",
        "order_qty",
        "unit_price",
        "due_date",
        "former_no",
        "remark",
    ),
    keys=("order_no",),
    export="order",
)
LINES = MillTable(
    "MILL/PLAN/ORDER_LINE",
    ("order_no", "line_no", "sku", "size_cd", "line_qty"),
    keys=("order_no", "line_no"),
    export="line",
)
SCANS = MillTable(
    "MILL/FLOOR/BUNDLE_SCAN",
    ("order_no", "bundle_no", "station_cd", "scanned_at", "piece_qty"),
    export="scan",
)
STYLES = MillTable(
    "MILL/PLAN/STYLE_MASTER",
    ("style_cd", "style_name", "grams", "launched_on"),
    ("style_cd",),
)
STORE_STOCK = MillTable(
    "MILL/STORE/STOCK_BALANCE",
    ("site_cd", "sku", "on_hand_qty", "unit_cost", "remark", "lot_cd"),
    keys=("site_cd", "sku"),
)
DEPOT_STOCK = MillTable(
    "MILL/DEPOT/STOCK_BALANCE",
    ("bin_no", "sku", "site_cd", "on_hand_qty", "counted_on"),
    keys=("bin_no", "sku"),
)
LOGGED_TABLES = (ORDERS, LINES, SCANS)


@dataclass(frozen=True)
class LakeExport:
    """The mill's data lake, exported as flat Parquet tables in one folder."""

    spark: SparkSession
    folder: str

    def table(self, name: str, schema: str) -> DataFrame:
        """Read an exported table with the given schema."""
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    def log(self, table: MillTable) -> DataFrame:
        """Read a table's event log."""
        return self._events(f"{table.export}_log", table.log_schema)

    def logs(self) -> dict[str, DataFrame]:
        """Return all event logs, keyed by table path."""
        return {table.path: self.log(table) for table in LOGGED_TABLES}

    def snapshots(self, table: MillTable) -> DataFrame:
        """Read a table's snapshots from previous nightly runs."""
        schema = f"{_string_schema(table.columns)}, {SNAPSHOT_SCHEMA}"
        return self._events(f"{table.export}_snapshots", schema)

    def staged_files(self) -> DataFrame:
        """Return one row per staged file, including its full contents."""
        schema = "file_path string, arrived_at timestamp_ntz, file_text string"
        return self.table("staging_files", schema)

    def manifest(self) -> DataFrame:
        """Return the staged files with their sizes and the metadata parsed from their paths."""
        size_bytes = octet_length("file_text").cast("long")
        files_df = self.staged_files().withColumns(
            {"size_bytes": size_bytes, "first_record_no": lit(0)}
        )
        return parse_file_paths(files_df, STAGING_ROOT)

    def uploads(self) -> DataFrame:
        """Return additional staged files as chunks numbered by ``piece_no``.

        Each chunk carries its file's arrival time, which is that of the last chunk to arrive.
        """
        schema = "file_path string, piece_no bigint, arrived_at timestamp_ntz, piece_text string"
        chunks_df = self.table("staging_uploads", schema).withColumnRenamed(
            "piece_text", "file_text"
        )
        arrivals_df = chunks_df.groupBy("file_path").agg(
            F.max("arrived_at").alias("arrived_at")
        )
        return lookup_join(
            chunks_df.drop("arrived_at"), arrivals_df, ["file_path"], "inner"
        )

    def registry(self) -> DataFrame:
        """Read the key registry."""
        return self.table("key_registry", _string_schema(REGISTRY_COLUMNS))

    def inventory(self) -> DataFrame:
        """Read the object listing of the event-log and snapshot zones."""
        schema = "object_path string, size_bytes bigint, modified_at timestamp_ntz"
        return self.table("lake_objects", schema)

    def _events(self, name: str, schema: str) -> DataFrame:
        return read_events(self.spark, [f"{self.folder}/{name}.parquet"], schema=schema)


class WorkingLake:
    """Three empty zones in a new scratch folder, into which parts of the export are restored."""

    def __init__(self, spark: SparkSession, export_folder: str):
        self.spark = spark
        self.export = LakeExport(spark, export_folder)
        self.folder = scratch_folder(spark, "lake")
        self.staging = StagingZone(
            spark, f"{self.folder}/staging", recorded_as=STAGING_ROOT
        )
        self.logs = LogZone(spark, f"{self.folder}/event-log")
        self.snapshots = SnapshotZone(spark, f"{self.folder}/snapshot")

    def restore(
        self,
        files_under: str | None = None,
        logs: Sequence[MillTable] = (),
        snapshots: Sequence[MillTable] = (),
    ) -> "WorkingLake":
        """Restore exported rows unchanged as CSV files and date-partitioned logs and snapshots.

        ``files_under`` is a table path, or an empty string for the whole staging zone.
        """
        steps: dict[str, Callable[[], None]] = {}
        if files_under is not None:
            steps["staged files"] = partial(self._restore_files, files_under)
        steps |= {f"log of {t.path}": partial(self._restore_log, t) for t in logs}
        steps |= {
            f"snapshots of {t.path}": partial(self._restore_snapshots, t)
            for t in snapshots
        }
        for_each_table(self.spark, steps, lambda name: steps[name]()).or_raise()
        return self

    def registry(self) -> DataFrame:
        """Restore the key registry to its native CSV format and read it back."""
        path = f"{self.folder}/registry"
        write_registry(self.export.registry(), path)
        return read_registry(self.spark, path)

    def result_table(self, name: str) -> VersionedTable:
        """Return a versioned table for job output, stored alongside the zones."""
        return VersionedTable(self.folder / "tables" / name)

    def _restore_files(self, subpath: str) -> None:
        (self.staging.root / subpath).make_folder()
        prefix = f"{STAGING_ROOT}/{subpath}".rstrip("/") + "/"
        files_df = self.export.staged_files()
        self.staging.restore(files_df.filter(col("file_path").startswith(prefix)))

    def _restore_log(self, table: MillTable) -> None:
        log = self.logs.table(table.path)
        log.append(
            repartition_for_sort(self.export.log(table), log.partition_columns),
            gathered=True,
        )

    def _restore_snapshots(self, table: MillTable) -> None:
        snapshots_df = self.export.snapshots(table)
        store = self.snapshots.table(table.path)
        dates = collect_distinct_values(snapshots_df, SNAPSHOT_DATE)
        store.write_dates(
            repartition_for_sort(snapshots_df, store.partition_columns), dates, ()
        )


def read_zone_contents(
    zone: LogZone | SnapshotZone, dates: Sequence[date] | None = None
) -> DataFrame:
    """Union all tables in a zone into a common schema, with source values packed in ``cells``."""
    paths = zone.table_paths()
    read_results = for_each_table(
        zone.spark, paths, lambda path: zone.table(path).read(dates)
    )
    return union_logs(
        read_results.or_raise() or {"": zone.table("").read()},
        lambda df: df.select(
            *(name for name in SYSTEM_COLUMNS if name in df.columns),
            cells(source_columns(df)).alias("cells"),
        ),
    )


def _string_schema(columns: Sequence[str]) -> str:
    return ", ".join(f"{name} string" for name in columns)
