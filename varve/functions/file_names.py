"""Parse the file type, timestamp and segment number from staged file names."""

from pyspark.sql import Column
from pyspark.sql.functions import isnotnull, regexp_extract, regexp_replace, when

CHANGE = "change"
FULL_LOAD = "full_load"
INVALID = "invalid"

# Change files are named TIMESTAMP.csv and full loads FULLLOAD-TIMESTAMP-LOADnnnnnnnn.csv,
# where TIMESTAMP is yyyyMMdd-HHmmssSSS.
_TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{8}-(?:[01][0-9]|2[0-3])[0-5][0-9][0-5][0-9][0-9]{3}"
)
_VALID_NAME_PATTERN = (
    rf"^(?:{_TIMESTAMP_PATTERN}|FULLLOAD-{_TIMESTAMP_PATTERN}-LOAD[0-9]{{8}})\.csv\z"
)
_SEGMENT_PATTERN = r"-LOAD([0-9]{8})\.csv\z"


def extract_timestamp(filename: Column) -> Column:
    """Extract the timestamp string from a file name, or return null if either is invalid."""
    timestamp = regexp_extract(filename, _TIMESTAMP_PATTERN, 0)
    return when(
        filename.rlike(_VALID_NAME_PATTERN) & isnotnull(stamp_time(timestamp)),
        timestamp,
    )


def format_timestamp(timestamp: Column) -> Column:
    """Reformat a file timestamp as ``yyyy-MM-dd HH:mm:ss.SSS``."""
    return regexp_replace(
        timestamp, "(....)(..)(..)-(..)(..)(..)(...)", "$1-$2-$3 $4:$5:$6.$7"
    )


def stamp_time(timestamp: Column) -> Column:
    """Parse a file timestamp as ``timestamp_ntz``, or return null if the date is invalid."""
    return format_timestamp(timestamp).try_cast("timestamp_ntz")


def extract_segment(filename: Column) -> Column:
    """Extract the trailing segment number from a full-load file name; null for other names."""
    return regexp_extract(filename, _SEGMENT_PATTERN, 1).try_cast("int")
