"""The staging zone: CSV files written by a replication tool, one directory per table."""

import time
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from os import PathLike

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    timestamp_millis,
)

from varve.functions.csv_bounds import Chunk, ChunkScan, compute_splits
from varve.functions.lake_paths import parent_path
from varve.operators.frames import union_by_name
from varve.operators.manifest import parse_file_paths, filter_valid_files
from varve.sources.scratch import materialize
from varve.sources.shipping import map_rows
from varve.sources.staged_files import StagedFiles
from varve.sources.storage import Location

MAX_UNSPLIT_FILE_BYTES = 32 * 1024 * 1024
FILE_VERSION_COLUMNS = ["file_path", "size_bytes", "modified_ms"]

_MIN_CHUNK_BYTES = 128
_TABLE_DEPTH = 3
_FILE_SCHEMA = "file_path string, size_bytes long, modified_ms long"
_SPLIT_SCHEMA = "first_record_no long, start long, end long"
_CHUNK_SCHEMA = (
    "offset long, has_odd_run boolean, "
    "readings array<struct<starts: long, first_start: long, ends_quoted: boolean>>"
)


class StagingZone:
    """Lists and reads staged files on executors. Ingestion never moves or deletes them.

    Args:
        root: Root directory of the staged files.
        recorded_as: Root path to record for lineage. Defaults to ``root``.
            Record IDs include the file path, so this keeps them stable when the zone is accessed
            through another scheme or mount.
        whole_file_bytes: Larger files are read in parallel, in splits of about this size. This
            setting never affects which records are read.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | PathLike,
        recorded_as: str | None = None,
        whole_file_bytes: int = MAX_UNSPLIT_FILE_BYTES,
    ):
        self.spark = spark
        self.root = Location(spark, root)
        self.recorded_as = (recorded_as or self.root.qualified).rstrip("/")
        self.whole_file_bytes = whole_file_bytes

    def listing(self, subdir: str = "", settle_seconds: float = 0) -> DataFrame:
        """List ``file_path``, ``size_bytes`` and ``modified_ms`` for every file under ``subdir``.

        Table directories are listed on executors, without reading file contents. Files younger
        than ``settle_seconds`` are excluded.
        """
        if not self.root.exists():
            raise FileNotFoundError(f"there is no staging zone at {self.root}")
        dirs = list(self._folders(subdir))

        def list_dirs(zone: StagedFiles, indices: Iterator[tuple]) -> Iterator[tuple]:
            for (index,) in indices:
                yield from zone.listed(*dirs[index])

        num_tasks = min(len(dirs), self.spark.sparkContext.defaultParallelism)
        files = self._map(
            self.spark.range(0, len(dirs), 1, num_tasks), list_dirs, _FILE_SCHEMA
        )
        if settle_seconds:
            return files.filter(
                col("modified_ms") <= (time.time() - settle_seconds) * 1000
            )
        return files

    def table_listing(self, table_path: str) -> DataFrame:
        """Return the :meth:`listing` for one table, excluding files in its subdirectories."""
        is_direct_child = (
            parent_path(col("file_path")) == f"{self.recorded_as}/{table_path}"
        )
        return self.listing(table_path).filter(is_direct_child)

    def manifest(self, subdir: str = "") -> DataFrame:
        """Build a manifest of the files under ``subdir`` for the naming and delivery audits.

        ``arrived_at`` is the modification time in the session time zone, which should match the
        time zone of the filename timestamps.
        """
        return _with_arrival_time(
            parse_file_paths(self.listing(subdir), self.recorded_as)
        )

    def contents(self, subdir: str = "") -> DataFrame:
        """Like :meth:`manifest`, with a :meth:`texts` row per split of each validly named file."""
        files = materialize(self.with_headers(self.listing(subdir)))
        text_df = self.texts(
            self._spread(self.pieces(filter_valid_files(files)), "start")
        )
        invalid_files = files.filter(isnull("stamp")).withColumn(
            "first_record_no", lit(0)
        )
        return _with_arrival_time(
            union_by_name([text_df, invalid_files]).drop("header_text")
        )

    def with_headers(self, listing: DataFrame) -> DataFrame:
        """Parse the listed paths and read ``header_text`` for validly named files.

        The header is null for invalidly named files, which are never opened, and for files that
        have changed since listing.
        """

        def read_headers(zone: StagedFiles, rows: Iterator[tuple]) -> Iterator[tuple]:
            for path, size, modified_ms, is_valid in rows:
                yield path, size, modified_ms, (
                    zone.header(path, size) if is_valid else None
                )

        parsed_df = parse_file_paths(self._spread(listing), self.recorded_as)
        input_df = parsed_df.select(
            *FILE_VERSION_COLUMNS, isnotnull("stamp").alias("is_valid")
        )
        headers_df = self._map(
            input_df, read_headers, f"{_FILE_SCHEMA}, header_text binary"
        )
        return parse_file_paths(headers_df, self.recorded_as)

    def is_large(self, size_bytes: Column) -> Column:
        """Return whether a file of this size is read in multiple splits."""
        return size_bytes > self.whole_file_bytes

    def pieces(self, files: DataFrame) -> DataFrame:
        """Split files with headers into record ranges: ``first_record_no``, ``start`` and ``end``.

        Large files are scanned in parallel, and only a few numbers per split are shuffled.
        """
        is_large = self.is_large(col("size_bytes"))
        small_files = files.filter(~is_large)
        large_files = files.filter(is_large)
        return as_whole_file_splits(small_files).unionByName(self._cut(large_files))

    def texts(self, splits: DataFrame) -> DataFrame:
        """Read each split into a ``file_text`` value that starts with the file's header."""

        def read_splits(zone: StagedFiles, rows: Iterator[tuple]) -> Iterator[tuple]:
            for *file, first_record_no, start, end, header in rows:
                content = zone.read(file, start, end)
                yield *file, first_record_no, header + content if start else content

        input_df = splits.select(
            *FILE_VERSION_COLUMNS, "first_record_no", "start", "end", "header_text"
        )
        text_df = self._map(
            input_df,
            read_splits,
            f"{_FILE_SCHEMA}, first_record_no long, file_text binary",
        )
        text_df = text_df.withColumn("file_text", col("file_text").cast("string"))
        return parse_file_paths(text_df, self.recorded_as)

    def restore(self, archive: DataFrame, order: str | None = None) -> None:
        """Restore archived files to the zone from ``file_path`` and ``file_text`` columns.

        A file may span multiple rows if ``order`` names the column to sort them by.
        """

        def write_files(zone: StagedFiles, parts: Iterator[tuple]) -> Iterator[tuple]:
            zone.write(parts)
            return iter(())

        if order:
            archive = archive.repartition("file_path").sortWithinPartitions(
                "file_path", order
            )
        parts = archive.select("file_path", col("file_text").cast("binary"))
        self._map(parts, write_files, "file_path string").write.save(
            format="noop", mode="append"
        )

    def move_out(self, files: DataFrame) -> DataFrame:
        """Move files to the same relative paths under ``target_root``, on the same file system.

        Returns each ``file_path`` with any ``suffix`` appended to avoid a name collision. The
        suffix is null if the file has changed since listing and is left in place.
        """

        def move_files(zone: StagedFiles, rows: Iterator[tuple]) -> Iterator[tuple]:
            for *file, target_root in rows:
                yield file[0], zone.move(file, target_root)

        input_df = self._spread(files.select(*FILE_VERSION_COLUMNS, "target_root"))
        return materialize(
            self._map(input_df, move_files, "file_path string, suffix string")
        )

    def _cut(self, files: DataFrame) -> DataFrame:
        chunk_size = max(self.whole_file_bytes, _MIN_CHUNK_BYTES)
        file_schema = f"{_FILE_SCHEMA}, header_text binary"

        def scan_chunks(zone: StagedFiles, rows: Iterator[tuple]) -> Iterator[tuple]:
            for *file, header, start in rows:
                yield *file, header, *zone.chunk(file, start, start + chunk_size)

        def build_splits(rows: Iterator[tuple]) -> Iterator[tuple]:
            for file, group in groupby(rows, itemgetter(0, 1, 2, 3)):
                file_chunks = [
                    Chunk(offset, has_odd_run, [ChunkScan(**s) for s in scans])
                    for *_, offset, has_odd_run, scans in group
                ]
                yield from (
                    (*file, *split)
                    for split in compute_splits(file_chunks, size=file[1])
                )

        offsets = explode(sequence(lit(0), col("size_bytes") - 1, lit(chunk_size)))
        ranges = files.select(
            *FILE_VERSION_COLUMNS, "header_text", offsets.alias("start")
        )
        chunks = self._map(
            self._spread(ranges, "start"),
            scan_chunks,
            f"{file_schema}, {_CHUNK_SCHEMA}",
        )
        sorted_chunks = chunks.repartition("file_path").sortWithinPartitions(
            "file_path", "offset"
        )
        splits = map_rows(
            sorted_chunks, build_splits, f"{file_schema}, {_SPLIT_SCHEMA}"
        )
        return parse_file_paths(splits, self.recorded_as)

    def _folders(self, subdir: str) -> Iterator[tuple[str, bool]]:
        """Yield ``(directory, recursive)`` pairs. Only table directories are listed recursively."""
        is_table = subdir.count("/") + 1 >= _TABLE_DEPTH
        entries = [] if is_table else list((self.root / subdir).entries())
        if not entries or not all(entry.is_folder for entry in entries):
            yield subdir, is_table
        for entry in entries:
            if entry.is_folder:
                yield from self._folders(f"{subdir}/{entry.name}".lstrip("/"))

    def _spread(self, df: DataFrame, *extra_keys: str) -> DataFrame:
        """Hash-partition by file path and any extra keys.

        Round-robin is unsafe because a listing recomputed after executor loss may have more files.
        """
        num_partitions = self.spark.sparkContext.defaultParallelism
        return df.repartition(num_partitions, "file_path", *extra_keys)

    def _map(self, df: DataFrame, func: Callable, schema: str) -> DataFrame:
        open_zone = partial(StagedFiles, self.root.qualified, self.recorded_as)
        return map_rows(df, lambda partition: func(open_zone(), partition), schema)


def as_whole_file_splits(files: DataFrame) -> DataFrame:
    """Represent each file as a single split."""
    zero = lit(0).cast("long")
    return files.withColumns(
        {"first_record_no": zero, "start": zero, "end": col("size_bytes")}
    )


def _with_arrival_time(files: DataFrame) -> DataFrame:
    return files.withColumn(
        "arrived_at", timestamp_millis("modified_ms").cast("timestamp_ntz")
    )
