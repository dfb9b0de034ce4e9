"""The exact results of :mod:`varve.queries.estimates`, stated in DuckDB SQL."""

from varve.queries.mill import LOGGED_TABLES
from varve.queries.mill_sql import EVENT_TIME, all_tables_sql

CHANGE_VOLUME_ANOMALIES = f"""
    WITH hours AS (
        SELECT table_path, unnest(generate_series(
            TIMESTAMP '2023-11-28', TIMESTAMP '2024-01-01 13:00:00', INTERVAL 1 HOUR)) AS hour_start
        FROM (SELECT unnest({[table.path for table in LOGGED_TABLES]}) AS table_path)),
    changes AS (
        SELECT DISTINCT *, date_trunc('hour', {EVENT_TIME}) AS hour_start
        FROM {all_tables_sql("log")} WHERE op IS DISTINCT FROM 'L'),
    counts AS (
        SELECT table_path, hour_start, hour(hour_start) AS hour_of_day,
            count(cdc_filename) AS change_count
        FROM hours LEFT JOIN changes USING (table_path, hour_start) GROUP BY ALL),
    usual AS (
        SELECT table_path, hour_of_day, avg(change_count) AS expected_count,
            stddev_samp(change_count) AS count_stddev
        FROM counts WHERE hour_start < TIMESTAMP '2023-12-25' GROUP BY ALL)
    SELECT table_path, hour_start, change_count, expected_count, count_stddev,
        (change_count - expected_count) / nullif(count_stddev, 0) AS z_score,
        abs(change_count - expected_count) > 3 * count_stddev + 1e-9 AS is_anomaly
    FROM counts JOIN usual USING (table_path, hour_of_day)
    WHERE hour_start >= TIMESTAMP '2023-12-25'"""
