"""Event log constants and helpers: op codes, lineage columns and change ordering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    concat,
    equal_null,
    ifnull,
    isnotnull,
    lit,
    make_date,
    right,
    sort_array,
    substring,
    when,
)

OP = "op"
FILENAME = "cdc_filename"
SEQUENCE = "cdc_file_seq"
LAST_MODIFIED = "cdc_last_modified"
DAY_COLUMNS = ("cdc_year", "cdc_month", "cdc_day")
SNAPSHOT_DATE = "cdc_snapshot_date"

LOG_COLUMNS = (OP, FILENAME, SEQUENCE, LAST_MODIFIED, *DAY_COLUMNS)
SYSTEM_COLUMNS = (*LOG_COLUMNS, SNAPSHOT_DATE)
LOG_SCHEMA = (
    "op string, cdc_filename string, cdc_file_seq string, cdc_last_modified string, "
    "cdc_year int, cdc_month int, cdc_day int"
)
SNAPSHOT_SCHEMA = f"{LOG_SCHEMA}, cdc_snapshot_date date"

# Segments of the same full load share sequence values, so the file name is needed both to
# identify an event uniquely and to break ties when ordering changes.
EVENT_ID = (FILENAME, SEQUENCE)
CHANGE_ORDER = (SEQUENCE, FILENAME)

# A sequence is the file timestamp (yyyyMMdd-HHmmssSSS), then the record's zero-padded position.
STAMP_LENGTH = 18
POSITION_DIGITS = 64

# Op codes. Any code outside LIVE_OPS, including null, is treated as a delete of its key.
LOAD = "L"
SNAPSHOT = "S"
INSERT = "I"
UPDATE = "U"
DELETE = "D"
LIVE_OPS = (LOAD, SNAPSHOT, INSERT, UPDATE)

_COLLISION_PREFIX = "source-"


def is_live(op_col: str = OP) -> Column:
    """Check whether the op code is an upsert (one of ``LIVE_OPS``). Never returns null."""
    return isnotnull(op_col) & col(op_col).isin(*LIVE_OPS)


def is_known_op(op_col: str = OP) -> Column:
    """Check whether the op code is one of the five recognized codes. Never returns null."""
    return isnotnull(op_col) & col(op_col).isin(*LIVE_OPS, DELETE)


def has_op(code: str, op_col: str = OP) -> Column:
    """Check whether the op code equals ``code``. Never returns null."""
    return equal_null(op_col, lit(code))


def has_sequence() -> Column:
    """Check whether a row has a non-null sequence and can therefore be ordered."""
    return isnotnull(SEQUENCE)


def padded_position(position: Column) -> Column:
    """Zero-pad a record's position for its sequence so string order matches numeric order."""
    padded = concat(lit("0" * POSITION_DIGITS), position.cast("string"))
    return right(padded, lit(POSITION_DIGITS))


def event_time(timestamp_col: str = LAST_MODIFIED) -> Column:
    """Return the event time as ``timestamp_ntz``."""
    return col(timestamp_col).cast("timestamp_ntz")


def event_hour() -> Column:
    """Truncate the event time to the hour, using a substring to avoid time zone conversion."""
    return concat(substring(LAST_MODIFIED, 1, 13), lit(":00:00")).cast("timestamp_ntz")


def event_date() -> Column:
    """Build the event date from partition columns only, so filters on it prune partitions."""
    return make_date(*DAY_COLUMNS)


def source_columns(df: DataFrame, but: Sequence[str] = ()) -> list[str]:
    """Return the source database's column names, excluding any listed in ``but``."""
    return [
        name for name in df.columns if name not in SYSTEM_COLUMNS and name not in but
    ]


def stored_name(source_name: str) -> str:
    """Map a lowercase source column name to its name in the event log.

    Names that collide with system columns are prefixed. Dots and backticks are replaced with
    underscores because Spark parses them as identifier syntax.
    """
    if source_name in SYSTEM_COLUMNS:
        return _COLLISION_PREFIX + source_name
    return source_name.replace(".", "_").replace("`", "_")


def alias_conflicting_columns(
    reserved: Sequence[str], columns: Sequence[str]
) -> list[Column]:
    """Return the given source columns, prefixing any that collide with reserved output names."""
    return [
        col(name).alias(_COLLISION_PREFIX * (name in reserved) + name)
        for name in columns
    ]


def cells(columns: Sequence[str]) -> Column:
    """Encode a row's non-null values as a sorted, schema-independent ``name=value`` array."""
    return sorted_non_empty_strings(
        [
            concat(lit(f"{name.removeprefix(_COLLISION_PREFIX)}="), name)
            for name in columns
        ]
    )


def differing_columns(old_col: str, new_col: str, columns: Sequence[str]) -> Column:
    """Return the sorted names of fields that differ between two struct columns (null-safe)."""
    return sorted_non_empty_strings(
        [
            when(~equal_null(f"{old_col}.{name}", f"{new_col}.{name}"), name)
            for name in columns
        ]
    )


def sorted_non_empty_strings(values: Sequence[Column]) -> Column:
    """Return an array of the non-null, non-empty strings, sorted by code point."""
    # Unlike array_compact, these functions support whole-stage code generation.
    filled = array(*(ifnull(value, lit("")) for value in values)).cast("array<string>")
    return sort_array(array_remove(filled, ""))
