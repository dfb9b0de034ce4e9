"""Base class for date-partitioned Parquet tables, shared by event logs and snapshot stores."""

import logging
import re
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, suppress
from datetime import date
from itertools import chain

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from varve.functions.events import SEQUENCE
from varve.operators.frames import create_empty_df
from varve.sources.locks import table_lock
from varve.sources.scans import SPLIT_BYTES, read_events
from varve.sources.storage import Location

ROWS_PER_FILE = 5_000_000

# Prefixes of the temporary directories where Spark and this library stage writes.
TEMP_DIR_PREFIXES = ("_temporary", ".spark-staging-", "_rewrite-")

logger = logging.getLogger(__name__)


class DatePartitionedTable(ABC):
    """A Parquet table with Hive-style date partitions, readable by any engine.

    A job records each write in ``_pending.json``, next to the data, before starting and clears the
    entry on completion. This lets the next job detect an interrupted write.
    """

    partition_columns: tuple[str, ...]
    system_schema: str
    _folder_format: str
    _folder_pattern: str
    _month_glob_format: str

    def __init__(self, location: Location, rows_per_file: int = ROWS_PER_FILE):
        self.location = location
        self.spark = location.spark
        self.rows_per_file = rows_per_file
        self._require_lease: Callable[[], None] | None = None

    @staticmethod
    @abstractmethod
    def row_date() -> Column:
        """Return an expression for a row's partition date."""

    def dates(self) -> list[date]:
        """Return the sorted dates that have data files, ignoring marker and orphan files."""
        return sorted(
            {day for partition, day in self._folders() if self._data_file(partition)}
        )

    def has_data(self) -> bool:
        """Return whether any partition has a data file."""
        return any(self._data_file(partition) for partition, _ in self._folders())

    def file_names(self) -> dict[date, list[str]]:
        """Return the sorted data file names by date, omitting dates that have none."""
        files_by_date = defaultdict(list)
        for partition, day in self._folders():
            files_by_date[day] += self._data_files(partition)
        return {
            day: sorted(files) for day, files in sorted(files_by_date.items()) if files
        }

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read the given dates (all by default), merging schemas and lowercasing column names.

        Files in other partitions are neither listed nor opened. If there are no data files, the
        result is empty and has only the system columns.
        """
        partitions = dict(self._folders(dates))
        if not any(map(self._data_file, partitions)):
            return self.read_system_columns(dates=[])
        try:
            df = self._load(partitions, mergeSchema=True)
        except Py4JJavaError:
            # Ignore corrupt files only when retrying schema inference, to skip zero-byte files.
            # The scan itself skips those too, but still fails on a file that is actually corrupt.
            schema = self._load(
                partitions, mergeSchema=True, ignoreCorruptFiles=True
            ).schema
            df = self._load(partitions, schema=schema)
        system_schema = StructType.fromDDL(self.system_schema)
        casts = {
            name: col(name).cast(system_schema[name].dataType)
            for name in self.partition_columns
        }
        return df.toDF(*(name.lower() for name in df.columns)).withColumns(casts)

    def read_system_columns(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Like :meth:`read`, but read only the system columns to avoid schema merging."""
        if partitions := dict(self._folders(dates)):
            return self._load(partitions, schema=self.system_schema)
        return create_empty_df(self.spark, StructType.fromDDL(self.system_schema))

    @contextmanager
    def lock(self) -> Iterator[None]:
        """Hold the table's writer lock, first recovering any interrupted rewrite."""
        with table_lock(self.location) as self._require_lease:
            try:
                if manifest := self._pending().get("rewrite"):
                    logger.warning(
                        "Completing a rewrite from %s", self.location / manifest["copy"]
                    )
                    self._install(manifest)
                yield
            finally:
                self._require_lease = None

    def leftover_folders(self) -> list[Location]:
        """List temp directories from interrupted writes. No job needs them while the lock is held."""
        names = (entry.name for entry in self.location.entries() if entry.is_folder)
        return [
            self.location / name for name in names if name.startswith(TEMP_DIR_PREFIXES)
        ]

    def rewrite(
        self,
        df: DataFrame,
        dates: Sequence[date],
        sort_by: Sequence[str],
        gathered: bool = False,
    ) -> None:
        """Overwrite date partitions with rows derived from them, without data loss on a crash.

        The new rows are fully written to a hidden temporary directory before any partition is
        overwritten. If the overwrite is interrupted, the next lock holder retries it from that
        copy. Set ``gathered`` to skip the shuffle when rows are still clustered by date, as read.
        """
        if not dates:
            return
        temp_dir = self.location.fresh_child("_rewrite")
        df.write.parquet(temp_dir.path)
        manifest = {
            "copy": temp_dir.name,
            "dates": [day.isoformat() for day in dates],
            "order": list(sort_by),
            "gathered": gathered,
            "schema": df.schema.jsonValue(),
        }
        self._note(rewrite=manifest)
        self._install(manifest)
        temp_dir.remove()

    def _install(self, manifest: dict) -> None:
        schema = StructType.fromJson(manifest["schema"])
        df = read_events(
            self.spark, [(self.location / manifest["copy"]).escaped], schema=schema
        )
        dates = [date.fromisoformat(day) for day in manifest["dates"]]
        df = df if manifest["gathered"] else self._gathered(df)
        self._overwrite(df, dates, manifest["order"])
        self._note(rewrite=None)

    def _overwrite(
        self, df: DataFrame, dates: Sequence[date], sort_by: Sequence[str]
    ) -> None:
        partitions = {
            *map(self._folder_format.format, dates),
            *dict(self._folders(dates)),
        }
        files_before = {
            partition: self._data_file(partition) for partition in partitions
        }
        writer = self._writer(df, sort_by).option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.location.path, mode="overwrite")
        # Dynamic overwrite skips partitions that receive no rows, which would leave stale data.
        for partition, old_file in files_before.items():
            if self._data_file(partition) == old_file:
                empty_df = df.drop(*self.partition_columns).limit(0)
                empty_df.write.parquet(
                    (self.location / partition).path, mode="overwrite"
                )

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance rows so each date spans few tasks; AQE splits the skewed dates."""
        return df.hint("rebalance", *self.partition_columns)

    def _writer(self, df: DataFrame, sort_by: Sequence[str]) -> DataFrameWriter:
        sorted_df = df.sortWithinPartitions(*self.partition_columns, *sort_by)
        writer = sorted_df.write.partitionBy(*self.partition_columns)
        # Sequence values are nearly unique, so attempting dictionary encoding wastes time.
        writer = writer.option(f"parquet.enable.dictionary#{SEQUENCE}", False)
        # A row group is read by a single task, regardless of the split size.
        writer = writer.option("parquet.block.size", SPLIT_BYTES)
        return writer.option("maxRecordsPerFile", self.rows_per_file)

    def _folders(
        self, dates: Iterable[date] | None = None
    ) -> Iterator[tuple[str, date]]:
        """Yield ``(directory, date)`` for each valid partition, optionally limited to ``dates``."""
        if dates is None:
            globs = ["/".join(f"{name}=*" for name in self.partition_columns)]
        else:
            dates = set(dates)
            globs = sorted(set(map(self._month_glob_format.format, dates)))
        for partition in chain.from_iterable(map(self.location.glob, globs)):
            if (day := self._date_of(partition)) and (dates is None or day in dates):
                yield partition, day

    def _date_of(self, partition: str) -> date | None:
        if match := re.fullmatch(self._folder_pattern, partition):
            with suppress(ValueError):
                return date(*map(int, match.groups()))
        return None

    def _data_file(self, partition: str) -> str | None:
        """Return the name of the first data file listed in a partition, if any."""
        return next(self._data_files(partition), None)

    def _data_files(self, partition: str) -> Iterator[str]:
        for entry in (self.location / partition).entries():
            if (
                entry.name.endswith(".parquet")
                and entry.name[0] not in "_."
                and entry.size_bytes
            ):
                yield entry.name

    def _load(self, partitions: Iterable[str], **options) -> DataFrame:
        return read_events(
            self.spark,
            [(self.location / partition).escaped for partition in partitions],
            basePath=self.location.path,
            pathGlobFilter="*.parquet",
            **options,
        )

    def _pending(self) -> dict:
        try:
            return (self.location / "_pending.json").read_json()
        except ValueError:
            return (self.location / "_pending-spare.json").read_json()

    def _note(self, **updates) -> None:
        """Update the pending state, writing the backup first so one file is always intact."""
        if self._require_lease:
            self._require_lease()
        pending = {
            name: value for name, value in (self._pending() | updates).items() if value
        }
        for name in ("_pending-spare.json", "_pending.json"):
            (self.location / name).write_json(pending)
