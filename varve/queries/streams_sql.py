"""The final results of :mod:`varve.queries.streams`, stated in DuckDB SQL."""

from varve.queries.ingest_sql import STAGING_TO_EVENT_LOG
from varve.queries.mill import DEPOT_STOCK
from varve.queries.mill_sql import (
    LINE_COLUMNS,
    IS_LIVE,
    EVENT_TIME,
    all_tables_sql,
    events,
    staged_log_sql,
    snapshot_sql,
)

STREAM_FILE_INGEST = STAGING_TO_EVENT_LOG

STREAM_STAGING_TO_CURRENT_TABLE = f"""
    SELECT {", ".join(DEPOT_STOCK.columns)}, cdc_filename, cdc_file_seq
    FROM {snapshot_sql(staged_log_sql(DEPOT_STOCK.path, DEPOT_STOCK.columns), "bin_no, sku")}"""

STREAM_CURRENT_STATE = f"SELECT * FROM {snapshot_sql('order_log', 'order_no')}"

STREAM_STATUS_TOTALS = f"""
    SELECT plant_cd, status_cd, count(*) AS order_count,
        CAST(sum(if(regexp_full_match(order_qty, '-?[0-9]{{1,10}}'),
            try_cast(order_qty AS BIGINT), 0)) AS BIGINT) AS total_qty
    FROM {snapshot_sql("order_log", "order_no")} GROUP BY ALL"""

STREAM_VERSION_HISTORY = f"""
    SELECT {LINE_COLUMNS}, cdc_filename, cdc_file_seq, {EVENT_TIME} AS valid_from,
        lead({EVENT_TIME}) OVER (PARTITION BY order_no, line_no ORDER BY cdc_file_seq, cdc_filename)
            AS valid_to
    FROM {events("line_log")} QUALIFY {IS_LIVE}"""

STREAM_EVENT_DEDUP = f"SELECT * FROM {events('scan_log')}"

STREAM_HOURLY_CHANGE_COUNTS = f"""
    SELECT table_path, date_trunc('hour', {EVENT_TIME}) AS hour_start, count(*) AS row_count,
        count(*) FILTER ({IS_LIVE}) AS live_rows, count(*) FILTER (op = 'D') AS delete_rows,
        row_count - live_rows - delete_rows AS unknown_rows, max({EVENT_TIME}) AS last_event_at
    FROM {all_tables_sql("log")} GROUP BY table_path, hour_start"""

STREAM_REPLICATION_UPTIME = f"""
    WITH times AS (
        SELECT table_path, {EVENT_TIME} AS time, count(*) AS n FROM {all_tables_sql("log")} GROUP BY ALL),
    marked AS (
        SELECT *, time >= lag(time) OVER (PARTITION BY table_path ORDER BY time) + INTERVAL 1 HOUR
            AS resumes
        FROM times),
    numbered AS (
        SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY table_path ORDER BY time) AS stretch
        FROM marked)
    SELECT table_path, min(time) AS first_event_at, max(time) AS last_event_at,
        CAST(sum(n) AS BIGINT) AS row_count
    FROM numbered GROUP BY table_path, stretch"""
