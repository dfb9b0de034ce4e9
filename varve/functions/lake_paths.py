"""Column expressions for parsing and building data lake paths."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    dayofmonth,
    format_string,
    left,
    length,
    lit,
    month,
    regexp_extract,
    regexp_replace,
    substr,
    substring_index,
    when,
    year,
)

from varve.functions.conversions import date_from_parts, to_date

# Partition directory layouts for event logs and snapshot stores.
_YEAR_FOLDER = "/cdc_year="
_LOG_PARTITION_PATTERN = r"/cdc_year=([0-9]+)/cdc_month=([0-9]+)/cdc_day=([0-9]+)\z"
_LOG_PARTITION_FORMAT = "/cdc_year=%d/cdc_month=%d/cdc_day=%d"
_SNAPSHOT_PARTITION_PATTERN = r"/cdc_snapshot_date=([^/]*)\z"


def path_relative_to(root: str, path: Column) -> Column:
    """Return the path relative to a zone root, or null if it is outside the zone."""
    prefix = root.rstrip("/") + "/"
    return when(path.startswith(prefix), substr(path, lit(len(prefix) + 1)))


def within(root: str, table_path: Column) -> Column:
    """Return a table's directory under a zone root. The relative path is the same in every zone."""
    return concat(lit(root.rstrip("/") + "/"), table_path)


def parent_path(path: Column) -> Column:
    """Return everything before the last slash, or an empty string if there is no slash."""
    return left(path, length(path) - length(path_basename(path)) - 1)


def path_basename(path: Column) -> Column:
    """Return the last segment of a path."""
    return substring_index(path, "/", -1)


def is_data_file(path: Column) -> Column:
    """Check for a Parquet file visible to readers: no path segment starts with an underscore."""
    return path.endswith(".parquet") & ~path.contains("/_") & ~path.startswith("_")


def log_partition_path(table_dir: Column, day: Column) -> Column:
    """Build the path of a daily partition in a table's event log."""
    suffix = format_string(
        _LOG_PARTITION_FORMAT, year(day), month(day), dayofmonth(day)
    )
    return when(day.isNotNull(), concat(table_dir, suffix))


def extract_log_table(path: Column) -> Column:
    """Return the table path preceding the first year partition, or null if there is none."""
    return when(path.contains(_YEAR_FOLDER), substring_index(path, _YEAR_FOLDER, 1))


def parse_log_date(path: Column) -> Column:
    """Parse the trailing year/month/day partition as a date; null if missing or invalid."""
    return date_from_parts(
        *(regexp_extract(path, _LOG_PARTITION_PATTERN, group) for group in (1, 2, 3))
    )


def strip_log_partition(path: Column) -> Column:
    """Remove the trailing year/month/day partition from a log path."""
    return regexp_replace(path, _LOG_PARTITION_PATTERN, "")


def parse_snapshot_date(path: Column) -> Column:
    """Parse the trailing snapshot partition as a date; null if missing or invalid."""
    return to_date(regexp_extract(path, _SNAPSHOT_PARTITION_PATTERN, 1))


def strip_snapshot_partition(path: Column) -> Column:
    """Remove the trailing date partition from a snapshot path."""
    return regexp_replace(path, _SNAPSHOT_PARTITION_PATTERN, "")
