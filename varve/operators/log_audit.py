"""Event log audits for missing, duplicate and replayed changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    input_file_name,
    isnull,
    lit,
    regexp_replace,
    right,
    struct,
    trim,
    upper,
    when,
)

from varve.functions.events import (
    CHANGE_ORDER,
    DELETE,
    EVENT_ID,
    FILENAME,
    INSERT,
    OP,
    POSITION_DIGITS,
    SEQUENCE,
    UPDATE,
    event_date,
    has_op,
    is_known_op,
    is_live,
    has_sequence,
    padded_position,
)
from varve.operators.frames import Logs, union_logs
from varve.operators.newest import get_latest_sequences, select_sequenced_rows
from varve.operators.skew import (
    HotKeys,
    salted_join,
    repartition_by_keys,
    estimate_task_count,
)
from varve.operators.snapshots import replay_log
from varve.operators.timeline import PreviousNonNull, with_window_features
from varve.sources.scratch import materialize

_LEADING_ZEROS = "(?<![0-9])0+(?=[0-9])"


def implausible_ops(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return events with an unknown op or invalid transition, e.g. an update of a missing row."""
    events = select_sequenced_rows(log, [*keys, OP])
    features = {"_cdc_old": PreviousNonNull(struct(OP, SEQUENCE))}
    row_exists = is_live(f"_cdc_old.{OP}")
    finding = (
        when(~is_known_op(), "unknown_op")
        .when(has_op(INSERT) & row_exists, "insert_on_existing")
        .when(has_op(UPDATE) & ~row_exists, "update_on_absent")
        .when(has_op(DELETE) & ~row_exists, "delete_on_absent")
    )
    checked = with_window_features(events, HotKeys.find(log, keys), features).select(
        *keys,
        OP,
        *EVENT_ID,
        finding.alias("finding"),
        col(f"_cdc_old.{OP}").alias("previous_op"),
        col(f"_cdc_old.{SEQUENCE}").alias("previous_seq"),
    )
    return checked.dropna(subset="finding")


def match_latest_sequences(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return live rows whose sequence matches the latest sequence of any key, not just their own.

    Building a snapshot by joining on the sequence alone is unsafe because the segments of a full
    load share sequences. ``is_stale`` flags the superseded rows that such a join would include.
    """
    log = log.filter(has_sequence())
    hot_keys = HotKeys.find(log, [SEQUENCE])
    latest_per_key = get_latest_sequences(log, keys).withColumnRenamed(
        "last_seq", SEQUENCE
    )
    latest_sequences = latest_per_key.select(SEQUENCE).distinct()
    matched = salted_join(
        log.filter(is_live()), latest_sequences, [SEQUENCE], "left_semi", hot_keys
    )
    flagged_latest = latest_per_key.withColumn("_cdc_own", lit(True))
    joined = salted_join(matched, flagged_latest, [*keys, SEQUENCE], "left", hot_keys)
    return joined.select(*keys, OP, *EVENT_ID, isnull("_cdc_own").alias("is_stale"))


def key_variants(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return live keys that differ from another only in case, surrounding spaces or leading zeros.

    If the source treats the variants as one key, it has one row where snapshots have
    ``variant_count`` rows. The variant flagged ``is_newest`` most likely matches the source row.
    """
    normalized_keys = (
        regexp_replace(upper(trim(name)), _LEADING_ZEROS, "") for name in keys
    )
    snapshot = materialize(
        replay_log(log, keys).select(
            *keys, *CHANGE_ORDER, array(*normalized_keys).alias("plain_key")
        )
    )
    sort_key = struct(*CHANGE_ORDER)
    variant_groups = (
        snapshot.groupBy("plain_key")
        .agg(count("*").alias("variant_count"), F.max(sort_key).alias("_cdc_newest"))
        .filter(col("variant_count") > 1)
    )
    variants = salted_join(
        snapshot,
        variant_groups,
        ["plain_key"],
        "inner",
        HotKeys.find(snapshot, ["plain_key"]),
    )
    is_newest = (sort_key == col("_cdc_newest")).alias("is_newest")
    return variants.select(*keys, "plain_key", "variant_count", is_newest)


def logged_files(logs: Logs) -> DataFrame:
    """Summarize each source file in each log, reporting duplicate rows and sequence gaps."""
    event_ids = union_logs(logs, lambda log: log.select(*EVENT_ID))
    per_record = (
        repartition_by_keys(event_ids, EVENT_ID, estimate_task_count(event_ids.count()))
        .groupBy(*event_ids.columns)
        .count()
    )
    row_count = F.sum("count")
    record_count = count(SEQUENCE)
    unsequenced_count = F.sum(when(has_sequence(), 0).otherwise(col("count")))
    last_position = right(F.max(SEQUENCE), lit(POSITION_DIGITS))
    return per_record.groupBy("table_path", FILENAME).agg(
        row_count.alias("row_count"),
        record_count.alias("record_count"),
        unsequenced_count.alias("unsequenced_rows"),
        (row_count - record_count - unsequenced_count).alias("repeated_rows"),
        F.min(SEQUENCE).alias("first_seq"),
        F.max(SEQUENCE).alias("last_seq"),
        coalesce(last_position >= padded_position(record_count), lit(False)).alias(
            "has_holes"
        ),
    )


def rows_per_file(logs: Logs) -> DataFrame:
    """Count rows per log and source file, returning ``table_path``, ``file_path`` and ``count``."""
    files = union_logs(logs, lambda log: log.select(col(FILENAME).alias("file_path")))
    return files.groupBy("table_path", "file_path").count()


def summarize_storage_by_day(logs: Logs) -> DataFrame:
    """Count the ``rows``, ``source_files`` and ``data_files`` of each log by event date."""
    events = union_logs(
        logs,
        lambda log: log.select(
            event_date().alias("event_date"),
            FILENAME,
            input_file_name().alias("data_file"),
        ),
    )
    per_file_pair = events.groupBy(*events.columns).count()
    return per_file_pair.groupBy("table_path", "event_date").agg(
        F.sum("count").alias("rows"),
        count_distinct(FILENAME).alias("source_files"),
        count_distinct("data_file").alias("data_files"),
    )
