"""The results of :mod:`varve.queries.ingest`, stated in DuckDB SQL."""

from varve.queries.mill import ORDERS, STORE_STOCK, STYLES
from varve.queries.mill_sql import (
    EVENT_DATE,
    STAGED_FILES,
    ORDER_COLUMNS,
    STAGED_EVENTS,
    VALID_FILES,
    all_tables_sql,
    staged_log_sql,
    snapshot_sql,
    daily_snapshots_sql,
    run_date_snapshots_sql,
)
from varve.queries.staging_sql import RESENT_FILE_DETECTION

_UNLOGGED_EVENTS = f"""(
    SELECT * EXCLUDE (header, fields) FROM {STAGED_EVENTS}
    ANTI JOIN {all_tables_sql("log")} USING (table_path, cdc_filename, cdc_file_seq))"""

_EXTENDED_ORDER_LOG = f"""(
    FROM order_log UNION ALL BY NAME
    FROM {staged_log_sql(ORDERS.path, [*ORDERS.columns, "ship_mode"])}
    ANTI JOIN order_log USING (cdc_filename, cdc_file_seq))"""

_STORED_DATES = "(SELECT DISTINCT cdc_snapshot_date FROM order_snapshots)"
_IS_LOAD_FILE = "regexp_matches(cdc_filename, '/FULLLOAD[^/]*$')"

STAGING_TO_EVENT_LOG = f"SELECT * EXCLUDE (header, fields) FROM {STAGED_EVENTS}"

DAILY_LAKE_RUN = f"""
    SELECT table_path, op, cdc_filename, cdc_file_seq, cdc_snapshot_date, cells
    FROM {run_date_snapshots_sql(f"(FROM {all_tables_sql('log')} UNION ALL BY NAME FROM {_UNLOGGED_EVENTS})")}"""

INGEST_FULL_LOAD = (
    f"SELECT * FROM {staged_log_sql(STYLES.path, STYLES.columns)} WHERE {_IS_LOAD_FILE}"
)

INGEST_CHANGE_FILES = f"""
    SELECT * FROM {staged_log_sql(STORE_STOCK.path, STORE_STOCK.columns)} WHERE NOT {_IS_LOAD_FILE}"""

INGEST_RESTART = f"""
    WITH logged AS (
        SELECT table_path, cdc_filename AS file_path, count(*) AS logged_rows
        FROM {all_tables_sql("log")} GROUP BY ALL),
    added AS (SELECT cdc_filename AS file_path, count(*) AS new_rows FROM {_UNLOGGED_EVENTS} GROUP BY ALL)
    SELECT file_path, table_path, record_count, coalesce(logged_rows, 0) AS rows_before,
        coalesce(new_rows, 0) AS rows_added, rows_before + rows_added AS rows_after
    FROM {VALID_FILES}
    LEFT JOIN logged USING (table_path, file_path) LEFT JOIN added USING (file_path)"""

INGEST_DURING_DELIVERY = f"SELECT *, false AS half_seen FROM ({STAGING_TO_EVENT_LOG})"

ONBOARD_NEW_TABLE = f"""
    SELECT *, DATE '2024-01-02' AS cdc_snapshot_date
    FROM {snapshot_sql(staged_log_sql(STORE_STOCK.path, STORE_STOCK.columns), "site_cd, sku")}"""

SNAPSHOT_SCHEMA_EVOLUTION = f"""
    SELECT {ORDER_COLUMNS}, ship_mode, op, cdc_filename, cdc_file_seq,
        DATE '2024-01-02' AS cdc_snapshot_date
    FROM {snapshot_sql(_EXTENDED_ORDER_LOG, "order_no")}"""

LATE_FILE_RESTATEMENT = f"""
    SELECT coalesce(o.cdc_snapshot_date, n.cdc_snapshot_date) AS cdc_snapshot_date,
        coalesce(o.order_no, n.order_no) AS order_no,
        CASE WHEN o.op IS NULL THEN 'added' WHEN n.op IS NULL THEN 'removed' ELSE 'replaced' END
            AS correction,
        o.cdc_file_seq AS old_seq, n.cdc_file_seq AS new_seq
    FROM {daily_snapshots_sql(_STORED_DATES, "order_log", "order_no")} o
    FULL JOIN {daily_snapshots_sql(_STORED_DATES, _EXTENDED_ORDER_LOG, "order_no")} n
        ON o.cdc_snapshot_date = n.cdc_snapshot_date AND o.order_no IS NOT DISTINCT FROM n.order_no
    WHERE (o.cdc_file_seq || o.cdc_filename) IS DISTINCT FROM (n.cdc_file_seq || n.cdc_filename)"""

RESENT_FILE_RETRACTION = f"""
    FROM {staged_log_sql(STORE_STOCK.path, STORE_STOCK.columns)}
    WHERE cdc_filename NOT IN (SELECT file_path FROM ({RESENT_FILE_DETECTION}))"""

_CSV_FIELD_PATTERN = r"""(?:"(?:[^"]|"")*"[^,\n]*|[^,\n]*)"""

STAGING_ARCHIVE_SWEEP = rf"""
    WITH whole_files AS (
        SELECT file_path, arrived_at, file_text FROM staging_files UNION ALL
        SELECT file_path, max(arrived_at), string_agg(piece_text, '' ORDER BY piece_no)
        FROM staging_uploads GROUP BY file_path),
    files AS (
        SELECT file_path, table_path, stamp, arrived_at, strlen(file_text) AS size_bytes,
            CASE WHEN file_kind <> 'invalid' THEN greatest(0, len(list_filter(
                regexp_extract_all(file_text, '{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*\n?'),
                lambda line: line NOT IN ('', e'\n', e'\r\n'))) - 1) END AS record_count
        FROM {STAGED_FILES.replace("staging_files", "whole_files")}),
    missing AS (
        SELECT cdc_filename AS file_path, count(*) AS records
        FROM (
            SELECT table_path, file_path AS cdc_filename,
                stamp || lpad(unnest(range(record_count))::VARCHAR, 64, '0') AS cdc_file_seq
            FROM files WHERE arrived_at >= DATE '2024-01-01')
        ANTI JOIN {all_tables_sql("log")} USING (table_path, cdc_filename, cdc_file_seq)
        GROUP BY ALL)
    SELECT file_path, table_path, size_bytes, record_count,
        coalesce(records, 0 * record_count) AS missing_records,
        CASE WHEN record_count IS NULL THEN 'quarantined' WHEN records IS NULL THEN 'archived'
            ELSE 'kept' END AS outcome,
        CASE outcome WHEN 'quarantined' THEN 'store://quarantine' WHEN 'archived'
            THEN 'store://archive' ELSE 'store://staging' END || file_path[16:] AS final_path
    FROM files LEFT JOIN missing USING (file_path)"""

LAKE_WIDE_ERASURE = f"""
    WITH everything AS (
        SELECT *, list_contains(cells, 'buyer_cd=B0000') AS of_buyer,
            list_filter(cells, lambda cell: starts_with(cell, 'order_no='))[1] AS order_cell
        FROM (
            SELECT *, 'log' AS zone, {EVENT_DATE} AS lake_date, true AS stored FROM {all_tables_sql("log")}
            UNION ALL BY NAME
            SELECT *, 'snapshot' AS zone, cdc_snapshot_date AS lake_date, true AS stored
            FROM {all_tables_sql("snapshots")}
            UNION ALL BY NAME
            SELECT *, 'log' AS zone, {EVENT_DATE} AS lake_date, false AS stored FROM {STAGED_EVENTS})),
    marked AS (
        SELECT *, coalesce(
            of_buyer OR order_cell IN (SELECT order_cell FROM everything WHERE of_buyer), false)
            AS barred
        FROM everything),
    matched AS (
        SELECT *, bool_or(stored AND NOT barred) OVER (
            PARTITION BY table_path, zone, cdc_filename, cdc_file_seq) AS logged
        FROM marked)
    SELECT table_path, zone, lake_date, count(*) FILTER (stored) AS rows_before,
        count(*) FILTER (stored AND barred) AS rows_removed,
        count(*) FILTER (NOT stored AND barred) AS records_blocked,
        count(*) FILTER (NOT (stored OR barred OR logged)) AS rows_added,
        rows_before - rows_removed + rows_added AS rows_after
    FROM matched GROUP BY table_path, zone, lake_date"""
