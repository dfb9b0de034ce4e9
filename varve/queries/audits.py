"""Data quality checks and statistics for the mill's logs and snapshots."""

from pyspark.sql import DataFrame, SparkSession

from varve.operators import activity, compare, history, log_audit, profiling
from varve.operators.snapshots import replay_log
from varve.queries.mill import LINES, ORDERS, SCANS, LakeExport, WorkingLake


def consumed_file_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a file ledger rebuilt from the logs, showing files ingested twice or with gaps."""
    lake = WorkingLake(spark, data_dir)
    return lake.result_table("logged_files").replace(
        log_audit.logged_files(lake.export.logs())
    )


def newest_sequence_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders matched on latest sequence number alone, flagging stale rows."""
    return log_audit.match_latest_sequences(
        LakeExport(spark, data_dir).log(ORDERS), ORDERS.keys
    )


def op_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order events whose operation is inconsistent with the preceding event."""
    return log_audit.implausible_ops(
        LakeExport(spark, data_dir).log(ORDERS), ORDERS.keys
    )


def snapshot_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each snapshot with the log to find rows the nightly runs missed or duplicated."""
    export = LakeExport(spark, data_dir)
    return compare.detect_snapshot_drift(
        export.log(ORDERS), export.snapshots(ORDERS), ORDERS.keys
    )


def reload_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order line changes lost in an outage by reconciling against the next full load."""
    return compare.changes_lost_before_reload(
        LakeExport(spark, data_dir).log(LINES), LINES.keys
    )


def daily_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loads, inserts, updates and deletes per table and day, including days with none."""
    return activity.count_changes_by_day(LakeExport(spark, data_dir).logs())


def daily_row_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily snapshot's expected order count, with the number added and removed."""
    return history.row_balance_by_day(
        LakeExport(spark, data_dir).log(ORDERS), ORDERS.keys
    )


def most_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequently changed orders per day."""
    return activity.busiest_keys_by_day(
        LakeExport(spark, data_dir).log(ORDERS), ORDERS.keys
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source column in the logs, to help choose types and detect corrupt data."""
    return profiling.profile_columns(LakeExport(spark, data_dir).logs())


def candidate_key_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate keys that could be registered for the scans table."""
    return profiling.evaluate_candidate_keys(LakeExport(spark, data_dir).log(SCANS))


def column_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a target type for each source column in the logs and report what would fail to cast."""
    return profiling.infer_column_types(LakeExport(spark, data_dir).logs())


def key_variant_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current orders that are likely duplicates with differently formatted order numbers."""
    return log_audit.key_variants(LakeExport(spark, data_dir).log(ORDERS), ORDERS.keys)


def snapshot_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute checksums of the current orders for reconciliation with the source system."""
    return compare.compute_bucket_checksums(
        replay_log(LakeExport(spark, data_dir).log(ORDERS), ORDERS.keys), ORDERS.keys
    )
