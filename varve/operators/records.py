"""Parse staged CSV files into event log rows."""

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    dayofmonth,
    explode,
    expr,
    get,
    lit,
    pmod,
    posexplode,
    transform,
    when,
    xxhash64,
)

from varve.functions.csv_text import (
    split_csv_fields,
    split_csv_lines,
    field_at,
    fields_at,
    header_names,
    header_index,
)
from varve.functions.events import (
    DAY_COLUMNS,
    FILENAME,
    LAST_MODIFIED,
    LOAD,
    OP,
    SEQUENCE,
    padded_position,
    stored_name,
)
from varve.functions.file_names import FULL_LOAD, format_timestamp
from varve.operators.skew import get_shuffle_partitions

# Bounds on the input that one task converts to Parquet, and the cost of opening another output
# file, expressed as the bytes that could be parsed in the same time.
_MIN_TASK_BYTES = 512 * 1024
_MAX_TASK_BYTES = 128 * 1024 * 1024
_BYTES_PER_NEW_FILE = 64 * 1024

# Above this column count, per-column generated code grows so large that a loop is faster.
_MAX_UNROLLED_COLUMNS = 90


def repartition_by_day(
    splits: DataFrame, bytes_by_day: Mapping[date, int]
) -> DataFrame:
    """Repartition file splits evenly by size so that each day is written to few Parquet files.

    Each day gets a contiguous byte range, and the total range is divided evenly: small days share
    a partition, while large days span several. The splits have not been read yet, so no file
    contents are shuffled.
    """
    sizes = {
        day: size + _BYTES_PER_NEW_FILE for day, size in sorted(bytes_by_day.items())
    }
    *starts, total_bytes = accumulate(sizes.values(), initial=0)
    parallelism = min(get_shuffle_partitions(splits), total_bytes // _MIN_TASK_BYTES)
    num_partitions = max(parallelism, total_bytes // _MAX_TASK_BYTES + 1)
    range_entries = (
        f"DATE'{day}', array({start}L, {sizes[day]}L)"
        for day, start in zip(sizes, starts)
    )
    day_range = expr(f"map({', '.join(range_entries)})[date(stamp_time)]")
    offset = (
        day_range[0]
        + (pmod(xxhash64("file_path"), day_range[1]) + col("start")) % day_range[1]
    )
    return splits.repartitionById(
        num_partitions, (offset * (num_partitions / total_bytes)).cast("int")
    )


def parse_events(file_contents: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each CSV record into a log row, mapping fields to columns by its file's header.

    A record's position comes from its line number rather than the task that read it, so
    sequences are deterministic across runs. No shuffle is required.

    Args:
        file_contents: The manifest columns ``file_path``, ``file_kind``, ``stamp`` and
            ``stamp_time``, plus ``file_text`` and its first record's position, ``first_record_no``.
        columns: The lower-cased source columns to produce.
    """
    text = col("file_text")
    year, month, day = DAY_COLUMNS
    stamp_date = col("stamp_time").cast("date")
    # Emit the header from a generator so that it is parsed once rather than once per column.
    per_file = file_contents.withColumn(
        "header", explode(array(header_names(text)))
    ).withColumns(
        {
            "slots": transform(
                lit([*columns, OP]), lambda name: header_index(col("header"), name)
            ),
            LAST_MODIFIED: format_timestamp(col("stamp")),
            year: F.year(stamp_date),
            month: F.month(stamp_date),
            day: dayofmonth(stamp_date),
        }
    )
    lines = per_file.select(
        "*", posexplode(split_csv_lines(text)).alias("line_no", "line")
    )
    records = lines.filter(col("line_no") > 0).withColumn(
        "fields", split_csv_fields(col("line"))
    )

    indices = range(len(columns) + 1)
    if len(columns) <= _MAX_UNROLLED_COLUMNS:
        *values, op_field = (field_at("fields", f"slots[{index}]") for index in indices)
    else:
        records = records.withColumn("values", fields_at("fields", "slots"))
        *values, op_field = (get("values", index) for index in indices)
    position = col("first_record_no") + col("line_no") - 1
    return records.select(
        *(value.alias(stored_name(name)) for name, value in zip(columns, values)),
        when(col("file_kind") == FULL_LOAD, LOAD).otherwise(op_field).alias(OP),
        col("file_path").alias(FILENAME),
        concat("stamp", padded_position(position)).alias(SEQUENCE),
        LAST_MODIFIED,
        *DAY_COLUMNS,
    )
