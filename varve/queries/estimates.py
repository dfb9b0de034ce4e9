"""Probabilistic sketches and statistical models built from the mill's event logs."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from varve.functions.events import DELETE, has_op
from varve.operators import sketches
from varve.operators.activity import detect_volume_anomalies
from varve.operators.prediction import predict_change_probabilities
from varve.queries.mill import LINES, ORDERS, LakeExport, WorkingLake

PREDICTION_DATE = date(2023, 12, 28)


def approx_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches of changed orders and estimate daily, weekly and total distinct counts."""
    lake = WorkingLake(spark, data_dir)
    daily_sketches = sketches.build_daily_key_sketches(
        lake.export.log(ORDERS), ORDERS.keys
    )
    return sketches.estimate_changed_keys(
        lake.result_table("order_sketches").replace(daily_sketches)
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: orders that account for at least 1% of any event log."""
    return sketches.find_heavy_hitters(LakeExport(spark, data_dir).logs(), "order_no")


def key_day_lookup_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily Bloom filter index on the line log and find candidate days for deleted orders."""
    lake = WorkingLake(spark, data_dir)
    index = sketches.build_daily_bloom_index(lake.export.log(LINES), ORDERS.keys)
    deleted_keys = lake.export.log(ORDERS).filter(has_op(DELETE)).select(*ORDERS.keys)
    return sketches.find_candidate_days(
        lake.result_table("line_index").replace(index), deleted_keys
    )


def change_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spikes and drops in the last week's change volume against the preceding four weeks."""
    return detect_volume_anomalies(
        LakeExport(spark, data_dir).logs(),
        train_from=datetime(2023, 11, 28),
        score_from=datetime(2023, 12, 25),
        score_through=datetime(2024, 1, 1, 13),
    )


def key_change_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live order's probability of changing within three days and the actual outcome."""
    log = LakeExport(spark, data_dir).log(ORDERS)
    return predict_change_probabilities(
        log, ORDERS.keys, PREDICTION_DATE, categories=["status_cd"]
    )
