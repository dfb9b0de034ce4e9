"""Check queries with no single correct result against exact counts and documented bounds."""

import math
import random
from collections import Counter
from datetime import date, timedelta

import pandas as pd
import pytest
from pyspark.sql.functions import struct

from tests.builders import KEYS, make_log_df, random_events, collect_row_counts
from tests.sql_check import fetch_rows
from varve.operators import sketches
from varve.operators.prediction import predict_change_probabilities
from varve.operators.repair import repair_shifted_columns
from varve.queries import estimates, housekeeping
from varve.queries.mill import LOGGED_TABLES
from varve.queries.mill_sql import EVENT_DATE, all_tables_sql, events, snapshot_sql

ORDER_NOS_SQL = " UNION ALL ".join(
    f"SELECT '{table.path}' AS table_path, order_no FROM {table.export}_log WHERE order_no NOT NULL"
    for table in LOGGED_TABLES
)


@pytest.fixture(params=["medium", "awkward", "empty"])
def export(request, exports):
    return exports[request.param]


def test_approx_changed_keys_is_within_five_percent(spark, export):
    day_key_pairs = fetch_rows(
        export,
        f"SELECT DISTINCT {EVENT_DATE}, order_no FROM order_log WHERE order_no NOT NULL",
    )
    rows = estimates.approx_changed_keys(spark, export).collect()
    assert sorted(row.event_date for row in rows) == sorted(
        {day for day, _ in day_key_pairs}
    )
    for end_date, *approx_counts in rows:
        for start_date, estimate in zip(
            (end_date, end_date - timedelta(days=6), date.min), approx_counts
        ):
            exact = len(
                {key for day, key in day_key_pairs if start_date <= day <= end_date}
            )
            assert abs(estimate - exact) <= max(0.05 * exact, 3)


def test_approx_hot_keys_reports_all_hot_keys_and_no_rare_keys(spark, export):
    exact_counts = fetch_rows(
        export,
        f"""SELECT table_path, order_no, count(*), sum(count(*)) OVER (PARTITION BY table_path)
        FROM ({ORDER_NOS_SQL}) GROUP BY table_path, order_no""",
    )
    reported = {
        row[:2]: row for row in estimates.approx_hot_keys(spark, export).collect()
    }
    for table, key, count, total in exact_counts:
        if row := reported.pop((table, key), None):
            assert row.total_rows == total
            assert abs(row.approx_rows - count) <= 0.005 * total <= count
        else:
            assert count < 0.01 * total
    assert not reported


def test_finds_heavy_hitter_at_threshold_among_many_rare_keys(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN 'hot' WHEN id % 210 = 1 THEN 'warm' ELSE string(id) END"
    log_df = spark.range(0, 400_000, numPartitions=20).selectExpr(f"{key_expr} AS k")
    ((_, hot_key, estimate, total),) = sketches.find_heavy_hitters(
        {"t": log_df}, "k"
    ).collect()
    assert (hot_key, total) == ("hot", 400_000)
    assert abs(estimate - 4_000) <= 2_000


def test_day_index_has_no_false_negatives_and_few_false_positives(spark, export):
    key_day_pairs = set(
        fetch_rows(
            export,
            f"SELECT order_no, {EVENT_DATE} FROM line_log WHERE order_no NOT NULL",
        )
    )
    probe_keys = set(
        fetch_rows(export, "SELECT order_no FROM order_log WHERE op = 'D'")
    ) - {(None,)}
    days = {day for _, day in key_day_pairs}
    true_matches = {pair for pair in key_day_pairs if pair[:1] in probe_keys}

    reported = collect_row_counts(estimates.key_day_lookup_index(spark, export))

    assert true_matches <= set(reported)
    assert all(
        n == 1 and (key,) in probe_keys and day in days
        for (key, day), n in reported.items()
    )
    assert (
        len(reported) - len(true_matches)
        <= 0.02 * (len(probe_keys) * len(days) - len(true_matches)) + 10
    )


def test_sample_contains_full_history_for_ten_percent_of_keys(spark, export):
    counts_sql = ", ".join(
        f"count(*) FILTER (table_path = '{t.path}')" for t in LOGGED_TABLES
    )
    population = fetch_rows(
        export,
        f"SELECT order_no, {counts_sql} FROM ({ORDER_NOS_SQL}) GROUP BY order_no",
    )
    sample = collect_row_counts(housekeeping.key_consistent_sample(spark, export))
    assert sample <= Counter(population)
    assert (
        abs(len(sample) - len(population) / 10) <= 1.5 * math.sqrt(len(population)) + 1
    )


def test_compaction_reports_counts_for_every_partition(spark, export):
    partition_counts = fetch_rows(
        export,
        f"""SELECT table_path, {EVENT_DATE}, count(*), count(DISTINCT logs), count(DISTINCT cdc_filename)
        FROM {all_tables_sql("log")} logs GROUP BY ALL""",
    )
    rows = housekeeping.event_log_compaction(spark, export).collect()
    assert sorted(row[:-1] for row in rows) == sorted(partition_counts)
    assert all(1 <= row.files_written <= row.rows_after for row in rows)


def _roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (len(labels) - num_positives))


def test_holdout_auc_is_no_worse_than_idle_days_baseline(spark, export):
    as_of_sql = f"DATE '{estimates.PREDICTION_DATE}'"
    ground_truth = fetch_rows(
        export,
        f"""SELECT order_no, {as_of_sql} - {EVENT_DATE}, EXISTS (
            FROM {events("order_log")} later WHERE later.order_no IS NOT DISTINCT FROM live.order_no
                AND {EVENT_DATE} BETWEEN {as_of_sql} + 1 AND {as_of_sql} + 3)
        FROM {snapshot_sql("order_log", "order_no", f"{EVENT_DATE} <= {as_of_sql}")} live""",
    )
    predictions_df = estimates.key_change_prediction(spark, export)
    rows = predictions_df.collect()
    assert Counter(row[:3] for row in rows) == Counter(ground_truth)
    assert all(0 <= row.change_chance <= 1 for row in rows)

    scored_pdf = pd.DataFrame(rows, columns=predictions_df.columns)
    if 50 <= scored_pdf.did_change.sum() <= len(rows) - 50:
        baseline_auc = _roc_auc(scored_pdf.did_change, -scored_pdf.idle_days)
        assert (
            _roc_auc(scored_pdf.did_change, scored_pdf.change_chance)
            >= baseline_auc - 0.03
        )


def test_future_events_do_not_leak_into_predictions(spark):
    log_df = make_log_df(spark, random_events(0))
    as_of_date = date(2024, 3, 10)
    with_future, without_future = (
        dict(
            predict_change_probabilities(df, KEYS, as_of_date, 2)
            .select("k", "change_chance")
            .collect()
        )
        for df in (log_df, log_df.where("cdc_day <= 10"))
    )
    assert with_future and with_future == pytest.approx(without_future)


def test_repairs_columns_shifted_by_positional_mapping(spark):
    # Synthetic rows, with the columns of two source files deliberately misaligned.
    rng = random.Random(0)
    due_dates = ["2024-03-07", None]
    expected_rows = [
        (f"WO{n}", f"{rng.randrange(99)}.50", rng.choice(due_dates), rng.choice("IUD"))
        for n in range(400)
    ]
    expected_rows[200] = ("WO200", "2024-03-07", None, "I")
    column_orders = {0: (3, 0, 1, 2), 1: (0, 2, 1, 3)}
    input_rows = [
        (
            *(row[position] for position in column_orders.get(n // 20, range(4))),
            str(n // 20),
            f"{n:03d}",
        )
        for n, row in enumerate(expected_rows)
    ]
    columns = ["k", "price", "due", "op"]
    log_df = spark.createDataFrame(
        input_rows, [*columns, "cdc_filename", "cdc_file_seq"]
    )

    repaired_df = repair_shifted_columns(log_df).sort("cdc_file_seq")
    rows = repaired_df.select(struct(*columns), "repaired_columns").collect()

    assert [tuple(values) for values, _ in rows] == expected_rows
    assert [repaired_columns for _, repaired_columns in rows[::20]] == [
        sorted(columns),
        ["due", "price"],
        *[[]] * 18,
    ]
