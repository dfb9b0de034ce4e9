"""Data quality checks for staged files.

Each check takes a manifest from :func:`varve.operators.manifest.parse_file_paths`. Delivery checks
also need ``arrived_at``. For content checks, a file may span several rows, one per chunk: each has
a ``file_text`` that starts with the header, and a ``first_record_no`` that is 0 only for the first
chunk. File contents are processed in the task that reads them and are never shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    date_diff,
    desc,
    equal_null,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    map_from_entries,
    min_by,
    nullif,
    percentile_approx,
    posexplode,
    posexplode_outer,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from varve.functions.conversions import millis_between
from varve.functions.csv_text import (
    split_csv_fields,
    split_csv_lines,
    field_at,
    fields_at,
    header_names,
    record_count,
    header_index,
)
from varve.functions.events import (
    FILENAME,
    LOAD,
    OP,
    SEQUENCE,
    is_known_op,
    is_live,
    padded_position,
)
from varve.functions.file_names import CHANGE, FULL_LOAD, INVALID
from varve.functions.lake_paths import within
from varve.operators.frames import Logs
from varve.operators.keys import key_columns_by_table
from varve.operators.log_audit import rows_per_file
from varve.operators.manifest import filter_by_kind, filter_valid_files
from varve.operators.newest import latest_event_where
from varve.operators.skew import HotKeys, lookup_join, salted_join
from varve.sources.scratch import materialize

_LAG_QUANTILES = {"p50_lag_ms": 0.5, "p90_lag_ms": 0.9, "p99_lag_ms": 0.99}


def summarize_backlog_by_table(
    manifest: DataFrame, logs: Logs, log_root: str
) -> DataFrame:
    """Count each table's staged files by kind and summarize those with no rows in its log yet."""
    files = manifest.join(rows_per_file(logs), ["table_path", "file_path"], "left")
    kind = col("file_kind")
    is_pending = (kind != INVALID) & isnull("count")
    tables = files.groupBy("table_path").agg(
        *(
            count_if(kind == name).alias(f"{name}_files")
            for name in (FULL_LOAD, CHANGE, INVALID)
        ),
        count_if(is_pending).alias("pending_files"),
        F.sum(when(is_pending, col("size_bytes")).otherwise(0)).alias("pending_bytes"),
        F.min(when(is_pending, col("stamp_time"))).alias("oldest_pending"),
    )
    return tables.withColumn("log_folder", within(log_root, col("table_path")))


def find_problems(manifest: DataFrame) -> DataFrame:
    """Report file and record errors that would fail ingestion or lose data, with their text."""
    text = when(isnotnull("stamp"), col("file_text"))
    files = manifest.select(
        "file_path",
        "file_name",
        "file_kind",
        "first_record_no",
        header_names(text).alias("header"),
        split_csv_lines(text).alias("lines"),
    )
    op_index = when(col("file_kind") == CHANGE, header_index(col("header"), lit(OP)))
    file_problem = (
        when(col("file_kind") == INVALID, "bad_name")
        .when(size("lines") < 2, "no_records")
        .when(op_index < 0, "no_op_column")
    )
    files = files.withColumns(
        {"width": size("header"), "op_slot": op_index, "file_problem": file_problem}
    )
    lines = (
        files.select("*", posexplode_outer("lines").alias("line_no", "line"))
        .withColumn("fields", split_csv_fields(col("line")))
        .withColumn(OP, field_at("fields", "op_slot"))
    )
    is_record = col("line_no") > 0
    field_count_diff = size("fields") - col("width")
    record_problems = array(
        when(field_count_diff < 0, "too_few_fields").when(
            field_count_diff > 0, "too_many_fields"
        ),
        when((col("op_slot") >= 0) & ~is_known_op(), "unknown_op"),
    )
    problems = when(is_record, record_problems).when(
        _is_first_chunk(), array("file_problem")
    )
    return lines.select(
        "file_path",
        when(is_record, _record_no()).cast("long").alias("record_no"),
        explode(problems).alias("problem"),
        coalesce("line", "file_name").alias("offending_text"),
    ).dropna(subset="problem")


def header_layouts(manifest: DataFrame) -> DataFrame:
    """List each table's distinct header layouts and their schema drift from the earliest file."""
    files = filter_valid_files(manifest).filter(_is_first_chunk())
    headers = files.withColumn("header", header_names(col("file_text")))
    layouts = (
        headers.groupBy("table_path", array_join("header", ",").alias("layout"))
        .agg(
            count("*").alias("file_count"),
            F.min("stamp_time").alias("first_stamp"),
            F.max("stamp_time").alias("last_stamp"),
            F.min(struct("stamp_time", "file_path")).alias("earliest"),
        )
        .dropna(subset="layout")
    )
    first_layout = min_by("layout", "earliest").over(Window.partitionBy("table_path"))
    names = split("layout", ",")
    baseline = split(first_layout, ",")
    return layouts.withColumns(
        {
            "added_columns": sort_array(array_except(names, baseline)),
            "missing_columns": sort_array(array_except(baseline, names)),
        }
    ).drop("earliest")


def renamed_columns(manifest: DataFrame) -> DataFrame:
    """Detect likely source column renames, which show up in the log as two separate columns.

    A rename is inferred when a new name replaces an old one in an otherwise identical header, and
    every file with the old name has an earlier timestamp than any file with the new one.
    """
    names = split("layout", ",")
    columns = header_layouts(manifest).select("*", explode(names).alias("new_name"))
    masked_header = transform(names, lambda name: nullif(name, col("new_name")))
    column_window = Window.partitionBy("table_path", "new_name")
    lifetimes = columns.withColumns(
        {
            "neighbours": masked_header,
            "renamed_by": F.min("first_stamp").over(column_window),
            "last_used": F.max("last_stamp").over(column_window),
        }
    )
    rename_window = Window.partitionBy("table_path", "neighbours").orderBy(
        "renamed_by", "new_name"
    )
    candidates = lifetimes.select(
        "table_path",
        F.lag("new_name").over(rename_window).alias("old_name"),
        "new_name",
        F.lag("last_used").over(rename_window).alias("renamed_after"),
        "renamed_by",
    )
    return candidates.filter(col("renamed_after") < col("renamed_by")).distinct()


def load_completeness(manifest: DataFrame) -> DataFrame:
    """Report the segment count, record count and missing segments of each full load."""
    load_keys = ["table_path", "load_stamp"]
    segment = col("segment_no")
    segments = filter_by_kind(manifest, FULL_LOAD).select(
        "table_path",
        col("stamp_time").alias("load_stamp"),
        segment,
        record_count(col("file_text")).alias("records"),
    )
    # The first gap is at 1 or right after an existing segment, so no other numbers need checking.
    candidate_numbers = array_distinct(array(lit(1), segment, segment + 1))
    number = col("number")
    records_by_segment = (
        segments.withColumn("number", explode(candidate_numbers))
        .groupBy(*load_keys, "number")
        .agg(F.sum(when(number == segment, col("records"))).alias("records"))
    )
    is_present = isnotnull("records")
    max_segment = F.max(when(is_present, number))
    first_gap = F.min(when(~is_present, number))
    return records_by_segment.groupBy(*load_keys).agg(
        count("records").alias("segment_count"),
        max_segment.alias("highest_segment"),
        (max_segment - count_if(is_present & (number > 0))).alias("missing_segments"),
        when(first_gap < max_segment, first_gap).alias("first_missing"),
        F.sum("records").alias("record_count"),
    )


def late_files(manifest: DataFrame) -> DataFrame:
    """Find change files that arrived out of order or after the date of their timestamp.

    A file is out of order (``overtaken``) if the earliest arrival among files with later timestamps
    precedes its own. That minimum is computed within the file's hour and over one aggregate row per
    later hour, which avoids sorting all of a large table's files in a single task.
    """
    files = _with_lag(manifest).withColumn(
        "hour", substring("stamp", 1, len("yyyyMMdd-HH"))
    )

    def min_arrival_after(order_column: str, *partition_columns: str) -> Column:
        newest_first = Window.partitionBy(*partition_columns).orderBy(
            desc(order_column)
        )
        return F.min("arrived_at").over(
            newest_first.rowsBetween(Window.unboundedPreceding, -1)
        )

    hour_keys = ["table_path", "hour"]
    hourly = files.groupBy(*hour_keys).agg(F.min("arrived_at").alias("arrived_at"))
    hourly = hourly.select(
        *hour_keys, min_arrival_after("hour", "table_path").alias("in_later_hours")
    )
    files = files.withColumn(
        "in_own_hour", min_arrival_after("stamp", *hour_keys)
    ).join(hourly, hour_keys)
    arrived_at = col("arrived_at")
    return files.select(
        "file_path",
        "table_path",
        "stamp_time",
        "lag_ms",
        (least("in_own_hour", "in_later_hours", arrived_at) < arrived_at).alias(
            "overtaken"
        ),
        (arrived_at.cast("date") > col("stamp_time").cast("date")).alias("missed_day"),
    ).filter(col("overtaken") | col("missed_day"))


def delivery_lag(manifest: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute change file delivery lag quantiles per table, with a rank error of 1/accuracy."""
    quantiles = percentile_approx("lag_ms", list(_LAG_QUANTILES.values()), accuracy)
    return (
        _with_lag(manifest)
        .groupBy("table_path")
        .agg(
            count("*").alias("file_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(_LAG_QUANTILES)
            ),
            F.max("lag_ms").alias("max_lag_ms"),
        )
    )


def losses_by_overlap(manifest: DataFrame) -> DataFrame:
    """Count the change records that incremental snapshots would miss for each candidate overlap.

    An end-of-day run applies a file only if it arrived at most ``overlap_days`` after the date of
    its timestamp. Each table gets one row per overlap, from 0 days to its maximum delay.
    """
    days_late = date_diff(
        col("arrived_at").cast("date"), col("stamp_time").cast("date")
    )
    arrivals = (
        filter_by_kind(manifest, CHANGE)
        .groupBy("table_path", greatest(days_late, lit(0)).alias("overlap_days"))
        .agg(F.sum(record_count(col("file_text"))).alias("records"))
    )
    max_delays = arrivals.groupBy("table_path").agg(F.max("overlap_days").alias("days"))
    overlaps = max_delays.select(
        "table_path", explode(sequence(lit(0), "days")), lit(0)
    )
    arrivals = arrivals.union(overlaps).groupBy("table_path", "overlap_days")
    arrivals = arrivals.agg(F.sum("records").alias("records"))
    table_window = Window.partitionBy("table_path")
    cumulative_records = F.sum("records").over(table_window.orderBy("overlap_days"))
    return arrivals.select(
        "table_path",
        "overlap_days",
        cumulative_records.alias("caught_records"),
        (F.sum("records").over(table_window) - cumulative_records).alias(
            "missed_records"
        ),
    )


def resent_files(manifest: DataFrame) -> DataFrame:
    """Find change files whose content duplicates an earlier file of the same table.

    Files are read once and compared by per-chunk SHA-256 digests. Chunking is deterministic.
    """
    text = col("file_text")
    chunk_digests = sort_array(collect_list(struct("first_record_no", sha2(text, 256))))
    file_digests = (
        filter_by_kind(manifest, CHANGE)
        .groupBy("file_path", "table_path")
        .agg(
            sha2(chunk_digests.cast("string"), 256).alias("digest"),
            F.sum(record_count(text)).alias("record_count"),
        )
    )
    files = materialize(file_digests).filter(col("record_count") > 0)
    content_keys = ["table_path", "digest"]
    # Change files are named by timestamp, so a table's minimum path is its oldest file.
    originals = (
        files.groupBy(*content_keys)
        .agg(F.min("file_path").alias("original_path"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    duplicates = salted_join(
        files, originals, content_keys, "inner", HotKeys.find(files, content_keys)
    )
    return duplicates.filter(col("file_path") != col("original_path")).select(
        "file_path", "table_path", "original_path", "record_count"
    )


def harm_of_resent_files(manifest: DataFrame, registry: DataFrame) -> DataFrame:
    """Find keys, across all keyed tables, whose current row was corrupted by replayed changes.

    A single aggregation finds each key's latest record with and without the resent files. ``key``
    holds the non-null key values as ``name=value``. ``harm`` is ``revived`` for a row that should
    be deleted, ``lost`` for one that should exist, and ``reverted`` for one with stale values in
    ``changed_columns``.
    """
    resent = materialize(resent_files(manifest))
    tables = materialize(
        key_columns_by_table(resent.select("table_path").distinct(), registry)
    )
    chunks = lookup_join(filter_valid_files(manifest), tables, ["table_path"], "inner")
    resent_paths = resent.select("file_path", "original_path")
    chunks = lookup_join(
        chunks.filter(size("key_columns") > 0), resent_paths, ["file_path"], "left"
    )

    def get_column_name(cell: Column) -> Column:
        return substring_index(cell, "=", 1)

    values = fields_at("fields", "sequence(0, size(header) - 1)")
    names = transform("header", lambda name: nullif(name, lit(OP)))
    cells = zip_with(names, values, lambda name, value: concat(name, lit("="), value))
    op = field_at("fields", f"int(array_position(header, '{OP}')) - 1")
    records = _parse_records(chunks).withColumns(
        {
            "cells": sort_array(array_compact(cells)),
            OP: when(col("file_kind") == FULL_LOAD, LOAD).otherwise(op),
            FILENAME: col("file_path"),
            SEQUENCE: concat("stamp", padded_position(_record_no())),
        }
    )
    key = F.filter(
        "cells", lambda cell: array_contains("key_columns", get_column_name(cell))
    )
    latest = records.groupBy("table_path", key.alias("key")).agg(
        latest_event_where(isnull("original_path"), [OP, SEQUENCE, "cells"]).alias(
            "sound"
        ),
        latest_event_where(lit(True), [OP, SEQUENCE, "cells"]).alias("actual"),
    )
    expected, actual = (
        when(is_live(f"{side}.{OP}"), col(side)) for side in ("sound", "actual")
    )
    changed = array_except(
        array_union(expected.cells, actual.cells),
        array_intersect(expected.cells, actual.cells),
    )
    changed = sort_array(array_distinct(transform(changed, get_column_name)))
    impact = (
        when(expected.isNull(), "revived")
        .when(actual.isNull(), "lost")
        .otherwise("reverted")
    )
    return latest.filter(~equal_null(expected.cells, actual.cells)).select(
        "table_path",
        "key",
        impact.alias("harm"),
        coalesce(changed, array()).alias("changed_columns"),
        expected[SEQUENCE].alias("sound_seq"),
        actual[SEQUENCE].alias("replayed_seq"),
    )


def key_coverage(manifest: DataFrame, registry: DataFrame) -> DataFrame:
    """Count the files missing each registered key column and the records where it is null.

    Counts are aggregated for all columns first, so the registry is joined to the small aggregate
    instead of to the files.
    """
    records = _parse_records(filter_valid_files(manifest))
    # A null column name is a sentinel for the whole record, and yields the table-level totals.
    names = concat("header", array(lit(None).cast("string")))
    counts = (
        records.select("*", posexplode(names).alias("slot", "key_column"))
        .groupBy("table_path", "key_column")
        .agg(
            count_if(_record_no() == 0).alias("files"),
            count("*").alias("records"),
            count(field_at("fields", "slot")).alias("filled"),
        )
    )
    entry = struct("key_column", struct("files", "filled"))
    tables = counts.groupBy("table_path").agg(
        F.max("files").alias("file_count"),
        F.max("records").alias("record_count"),
        collect_list(when(isnotnull("key_column"), entry)).alias("found"),
    )
    table_keys = key_columns_by_table(tables, registry)
    table_keys = table_keys.withColumn("key_column", explode("key_columns"))
    column_stats = try_element_at(map_from_entries("found"), "key_column")
    return table_keys.select(
        "table_path",
        "key_column",
        "file_count",
        (col("file_count") - zeroifnull(column_stats["files"])).alias("files_lacking"),
        "record_count",
        (col("record_count") - zeroifnull(column_stats["filled"])).alias(
            "null_records"
        ),
    )


def _parse_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record, with its ``header``, ``fields`` and ``line_no`` in its chunk."""
    text = col("file_text")
    parsed = chunks.withColumns(
        {"header": header_names(text), "lines": split_csv_lines(text)}
    )
    return (
        parsed.select("*", posexplode_outer("lines").alias("line_no", "line"))
        .filter(col("line_no") > 0)
        .withColumn("fields", split_csv_fields(col("line")))
    )


def _record_no() -> Column:
    return col("first_record_no") + col("line_no") - 1


def _is_first_chunk() -> Column:
    return col("first_record_no") == 0


def _with_lag(manifest: DataFrame) -> DataFrame:
    lag = millis_between(col("stamp_time"), col("arrived_at"))
    return filter_by_kind(manifest, CHANGE).withColumn("lag_ms", lag)
