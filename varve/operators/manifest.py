"""Staging zone manifest, with file metadata derived only from file paths."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when

from varve.functions.file_names import (
    CHANGE,
    FULL_LOAD,
    INVALID,
    extract_segment,
    extract_timestamp,
    stamp_time,
)
from varve.functions.lake_paths import (
    path_relative_to,
    parent_path,
    log_partition_path,
    path_basename,
    within,
)


def parse_file_paths(files: DataFrame, staging_root: str) -> DataFrame:
    """Add metadata columns parsed from ``file_path``.

    The new columns are ``table_path``, ``file_name``, ``file_kind``, ``stamp``, ``stamp_time``
    and ``segment_no``. The last three are null where they do not apply. Files outside a table
    folder are marked invalid.
    """
    path = col("file_path")
    name = col("file_name")
    kind = (
        when(isnull("stamp"), INVALID)
        .when(isnull("segment_no"), CHANGE)
        .otherwise(FULL_LOAD)
    )
    return (
        files.withColumns(
            {
                "table_path": parent_path(path_relative_to(staging_root, path)),
                "file_name": path_basename(path),
            }
        )
        .withColumn("stamp", when(col("table_path") != "", extract_timestamp(name)))
        .withColumns(
            {
                "stamp_time": stamp_time(col("stamp")),
                "segment_no": when(isnotnull("stamp"), extract_segment(name)),
            }
        )
        .withColumn("file_kind", kind)
    )


def filter_by_kind(manifest: DataFrame, kind: str) -> DataFrame:
    """Filter the manifest to files with the given ``file_kind``."""
    return manifest.filter(col("file_kind") == kind)


def filter_valid_files(manifest: DataFrame) -> DataFrame:
    """Filter the manifest to change files and full-load files."""
    return manifest.filter(isnotnull("stamp"))


def with_log_folder(manifest: DataFrame, log_root: str) -> DataFrame:
    """Add ``log_folder``, the target partition path for each file, or null for invalid files."""
    table_folder = within(log_root, col("table_path"))
    return manifest.withColumn(
        "log_folder", log_partition_path(table_folder, col("stamp_time").cast("date"))
    )
