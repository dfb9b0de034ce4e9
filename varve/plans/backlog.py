"""The backlog of staged files to ingest in a single run."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count_if,
    flatten,
    isnotnull,
    isnull,
    map_from_entries,
    sort_array,
    struct,
    transform,
    when,
)

from varve.functions.csv_text import header_names
from varve.functions.events import FILENAME, OP
from varve.operators.manifest import filter_valid_files
from varve.operators.records import repartition_by_day, parse_events
from varve.sources.event_log import EventLog
from varve.sources.ledger import CONSUMED, QUARANTINED, Ledger
from varve.sources.scratch import workspace
from varve.sources.staged_files import StagedFilesChangedError
from varve.sources.staging import StagingZone, as_whole_file_splits
from varve.sources.storage import Location


@dataclass(frozen=True)
class TableBacklog:
    """Statistics about one table's staged files, used to plan how they are read.

    Attributes:
        changed_files: Number of valid files that changed between listing and reading the headers.
        bytes_by_day: Total size of the valid files for each day that has any.
        header_names: The (position, name) pairs from all headers, sorted by position.
        newest_ms: Latest file modification time, in milliseconds.
    """

    valid_files: int
    invalid_files: int
    large_files: int
    changed_files: int
    bytes_by_day: dict[date, int]
    header_names: list[tuple[int, str]]
    newest_ms: int

    @property
    def columns(self) -> list[str]:
        """The union of source columns across all files, in approximate header order."""
        return list(
            dict.fromkeys(name for _, name in self.header_names if name and name != OP)
        )


class Backlog:
    """A fixed list of staged files. Files that arrive later are left for the next run."""

    def __init__(
        self, staging: StagingZone, listing: DataFrame, manifest_dir: Location
    ):
        self.staging = staging
        files = staging.with_headers(listing)
        files.write.parquet(manifest_dir.path)
        self.manifest = staging.spark.read.schema(files.schema).parquet(
            manifest_dir.escaped
        )
        summary = self._summary().collect()
        self.tables = {path: TableBacklog(**stats.asDict()) for path, stats in summary}

    @cached_property
    def table_paths(self) -> list[str]:
        """The tables with validly named files, largest first because those take the longest."""
        paths = (path for path, table in self.tables.items() if table.valid_files)
        return sorted(
            paths,
            key=lambda path: (-sum(self.tables[path].bytes_by_day.values()), path),
        )

    def files(self, table_path: str) -> DataFrame:
        """Return the manifest of one table's validly named files."""
        return filter_valid_files(self.manifest).filter(col("table_path") == table_path)

    def events(self, table_path: str) -> DataFrame:
        """Parse one table's files into log rows with the union of all header columns.

        The result is partitioned by day, ready to write. Only the listed files are opened, and
        only their names are shuffled: each task parses the bytes that it reads.
        """
        table = self.tables[table_path]
        files = self.files(table_path)
        if table.changed_files:
            raise StagedFilesChangedError(
                f"files of {table_path} changed since they were listed"
            )
        splits = (
            self.staging.pieces(files)
            if table.large_files
            else as_whole_file_splits(files)
        )
        chunks = self.staging.texts(repartition_by_day(splits, table.bytes_by_day))
        return parse_events(chunks, table.columns)

    def unlogged(self, events: DataFrame, table_path: str, log: EventLog) -> DataFrame:
        """Return the :meth:`events` never written to the log. The caller must hold its lock."""
        files = self.files(table_path).select(col("file_path").alias(FILENAME))
        return log.lacking(events, list(self.tables[table_path].bytes_by_day), files)

    def enter_into(self, ledger: Ledger, but_tables: Iterable[str] = ()) -> None:
        """Mark the files as processed in the ledger. Call only after their events are written."""
        if self.tables:
            status = when(isnull("stamp"), QUARANTINED).otherwise(CONSUMED)
            processed_files = self.manifest.filter(~col("table_path").isin(*but_tables))
            newest_ms = max(table.newest_ms for table in self.tables.values())
            ledger.record(processed_files.withColumn("status", status), newest_ms)

    def _summary(self) -> DataFrame:
        """Return one row per table with its path and a struct of :class:`TableBacklog` fields."""
        is_valid = isnotnull("stamp")
        count_conditions = {
            "valid_files": is_valid,
            "invalid_files": ~is_valid,
            "large_files": is_valid & self.staging.is_large(col("size_bytes")),
            "changed_files": is_valid & isnull("header_text"),
        }
        day = col("stamp_time").cast("date").alias("day")
        daily_stats = self.manifest.groupBy("table_path", day).agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
            F.sum("size_bytes").alias("bytes"),
            collect_set(header_names(col("header_text").cast("string"))).alias(
                "headers"
            ),
            F.max("modified_ms").alias("newest_ms"),
        )
        day_and_bytes = when(isnotnull("day"), struct("day", "bytes"))
        indexed_headers = transform(
            flatten(collect_set("headers")),
            lambda names: transform(names, lambda name, index: struct(index, name)),
        )
        table_stats = struct(
            *(F.sum(name).alias(name) for name in count_conditions),
            map_from_entries(collect_list(day_and_bytes)).alias("bytes_by_day"),
            sort_array(flatten(indexed_headers)).alias("header_names"),
            F.max("newest_ms").alias("newest_ms"),
        )
        return daily_stats.groupBy("table_path").agg(table_stats)


@contextmanager
def backlog_of(staging: StagingZone, listing: DataFrame) -> Iterator[Backlog]:
    """Materialize a file listing as a backlog for the duration of a ``with`` block."""
    with workspace(staging.spark, "backlog") as scratch:
        yield Backlog(staging, listing, scratch)
