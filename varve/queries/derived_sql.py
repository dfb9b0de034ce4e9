"""The results of :mod:`varve.queries.derived`, stated in DuckDB SQL."""

from varve.queries.mill import ORDERS
from varve.queries.mill_sql import (
    EVENT_DATE,
    IS_LIVE,
    LIVE_OPS,
    ORDER_COLUMNS,
    SCAN_COLUMNS,
    EVENT_TIME,
    calendar,
    events,
    latest_rows_sql,
    snapshot_sql,
    daily_snapshots_sql,
)

_VALUE_COLUMNS = ORDERS.columns[1:]
_ORDER_WINDOW = (
    "WINDOW w AS (PARTITION BY order_no ORDER BY cdc_file_seq, cdc_filename)"
)
_ORDER_JOIN_CONDITION = "o.order_no IS NOT DISTINCT FROM n.order_no"


def _expand_per_column(template: str, columns: tuple[str, ...] = _VALUE_COLUMNS) -> str:
    return ", ".join(template.replace("?", name) for name in columns)


def _order_snapshot_sql(day: str) -> str:
    return latest_rows_sql(
        "order_snapshots", "order_no", f"op = 'S' AND cdc_snapshot_date = DATE '{day}'"
    )


_CHANGED_COLUMNS = f"""list_sort(list_filter(
    [{_expand_per_column("CASE WHEN o.? IS DISTINCT FROM n.? THEN '?' END")}], lambda c: c IS NOT NULL))"""

LATEST_SEQ_PER_KEY = """
    SELECT order_no, line_no, max(cdc_file_seq) AS last_seq FROM line_log GROUP BY ALL"""

SNAPSHOT_AS_OF_TIME = f"""
    SELECT * EXCLUDE (cdc_year, cdc_month, cdc_day)
    FROM {snapshot_sql("order_log", "order_no", f"{EVENT_TIME} <= TIMESTAMP '2023-12-15 12:00:00'")}"""

ROW_VERSION_HISTORY = f"""
    SELECT {ORDER_COLUMNS}, cdc_filename, cdc_file_seq, row_number() OVER w AS version_no,
        {EVENT_TIME} AS valid_from, valid_to, valid_to IS NULL AS is_current
    FROM (SELECT *, lead({EVENT_TIME}) OVER w AS valid_to FROM {events("order_log")} {_ORDER_WINDOW})
    WHERE {IS_LIVE} {_ORDER_WINDOW}"""

DAILY_NET_CHANGES = f"""
    WITH states AS {daily_snapshots_sql(calendar("order_log"), "order_log", "order_no")}
    SELECT coalesce(n.cdc_snapshot_date, o.cdc_snapshot_date + 1) AS event_date,
        CASE WHEN o.op IS NULL THEN 'I' WHEN n.op IS NULL THEN 'D' ELSE 'U' END AS net_op,
        {_expand_per_column("CASE WHEN n.op IS NULL THEN o.? ELSE n.? END AS ?", ORDERS.columns)}
    FROM states o FULL JOIN states n
        ON o.cdc_snapshot_date + 1 = n.cdc_snapshot_date AND {_ORDER_JOIN_CONDITION}
    WHERE event_date IN {calendar("order_log")} AND (net_op <> 'U' OR len({_CHANGED_COLUMNS}) > 0)"""

COLUMN_CHANGE_FEED = f"""
    WITH pairs AS (
        SELECT order_no, cdc_filename, cdc_file_seq, cdc_last_modified,
            lag([{_expand_per_column("?")}]) OVER w AS olds, [{_expand_per_column("?")}] AS news
        FROM {events("order_log")} {_ORDER_WINDOW}
        QUALIFY {IS_LIVE} AND lag({IS_LIVE}) OVER w)
    SELECT * FROM (
        SELECT * EXCLUDE (olds, news), unnest([{_expand_per_column("'?'")}]) AS column_name,
            unnest(olds) AS old_value, unnest(news) AS new_value
        FROM pairs)
    WHERE old_value IS DISTINCT FROM new_value"""

DELETED_ROW_RECOVERY = f"""
    SELECT n.order_no, {_expand_per_column("o.?")}, o.cdc_file_seq AS live_seq, n.op AS hiding_op,
        n.op IS NOT DISTINCT FROM 'D' AS is_delete,
        CAST(n.cdc_last_modified AS TIMESTAMP) AS hidden_at
    FROM (FROM {latest_rows_sql("order_log", "order_no")} WHERE NOT {IS_LIVE}) n
    LEFT JOIN {latest_rows_sql("order_log", "order_no", IS_LIVE)} o ON {_ORDER_JOIN_CONDITION}"""

SNAPSHOT_DIFF = f"""
    SELECT coalesce(o.order_no, n.order_no) AS order_no,
        CASE WHEN o.op IS NULL THEN 'added' WHEN n.op IS NULL THEN 'removed' ELSE 'changed' END
            AS change_kind,
        CASE WHEN change_kind = 'changed' THEN {_CHANGED_COLUMNS} ELSE [] END AS changed_columns,
        o.cdc_file_seq AS old_seq, n.cdc_file_seq AS new_seq
    FROM {_order_snapshot_sql("2023-12-30")} o FULL JOIN {_order_snapshot_sql("2023-12-31")} n ON {_ORDER_JOIN_CONDITION}
    WHERE change_kind <> 'changed' OR len({_CHANGED_COLUMNS}) > 0"""

_MERGED_COLUMNS = _expand_per_column(
    "CASE WHEN merge_action IN ('kept', 'deleted') THEN o.? ELSE n.? END AS ?",
    (*ORDERS.columns, "cdc_filename", "cdc_file_seq"),
)
_MERGE_DATE_FILTER = f"{EVENT_DATE} IN (DATE '2023-12-31', DATE '2024-01-01')"

CURRENT_TABLE_MERGE = f"""
    SELECT {_MERGED_COLUMNS}, merge_action FROM (
        SELECT o, n, CASE
            WHEN o.op IS NULL THEN CASE WHEN n.op IN {LIVE_OPS} THEN 'inserted' ELSE 'ignored' END
            WHEN n.cdc_file_seq || n.cdc_filename > o.cdc_file_seq || o.cdc_filename
                THEN CASE WHEN n.op IN {LIVE_OPS} THEN 'updated' ELSE 'deleted' END
            ELSE 'kept' END AS merge_action
        FROM {_order_snapshot_sql("2023-12-31")} o
        FULL JOIN {latest_rows_sql("order_log", "order_no", _MERGE_DATE_FILTER)} n ON {_ORDER_JOIN_CONDITION})"""

TYPED_SNAPSHOT = rf"""
    WITH typed AS (
        SELECT *,
            CASE WHEN regexp_full_match(order_qty, ' *-?\d+ *')
                THEN try_cast(order_qty AS INT) END AS qty,
            CASE WHEN regexp_full_match(unit_price, ' *-?\d{{1,8}}(\.\d\d?)? *')
                THEN try_cast(unit_price AS DECIMAL(10, 2)) END AS price,
            CASE WHEN regexp_full_match(due_date, ' *\d{{4}}-\d\d-\d\d *')
                AND due_date NOT LIKE '%0000-%' THEN try_cast(due_date AS DATE) END AS due
        FROM {snapshot_sql("order_log", "order_no")})
    SELECT order_no, buyer_cd, plant_cd, status_cd, qty AS order_qty, price AS unit_price,
        due AS due_date, former_no, remark,
        list_filter([
            CASE WHEN due IS NULL AND typed.due_date IS NOT NULL THEN 'due_date' END,
            CASE WHEN qty IS NULL AND typed.order_qty IS NOT NULL THEN 'order_qty' END,
            CASE WHEN price IS NULL AND typed.unit_price IS NOT NULL THEN 'unit_price' END],
            lambda c: c IS NOT NULL) AS bad_columns
    FROM typed"""

_OF_LIVE_ORDER = f"CASE WHEN o.op IN {LIVE_OPS} THEN o.? END AS ?"

LINES_WITH_ORDERS_SNAPSHOT = f"""
    SELECT l.order_no, line_no, sku, size_cd, line_qty,
        CASE WHEN o.op IN {LIVE_OPS} THEN 'live'
            WHEN o.cdc_file_seq IS NULL THEN 'unknown' ELSE 'deleted' END AS parent_state,
        {_expand_per_column(_OF_LIVE_ORDER, ("buyer_cd", "plant_cd", "status_cd"))}
    FROM {snapshot_sql("line_log", "order_no, line_no")} l
    LEFT JOIN {latest_rows_sql("order_log", "order_no")} o ON l.order_no = o.order_no"""

SCANS_WITH_ORDER_AS_OF = f"""
    SELECT s.cdc_filename, s.cdc_file_seq, s.order_no, bundle_no, station_cd,
        CASE WHEN o.op IN {LIVE_OPS} THEN o.cdc_file_seq END AS order_seq,
        {_expand_per_column(_OF_LIVE_ORDER, ("status_cd", "plant_cd"))}
    FROM (FROM {events("scan_log")} WHERE {IS_LIVE}) s
    ASOF LEFT JOIN {latest_rows_sql("order_log", "order_no, cdc_last_modified")} o
        ON s.order_no = o.order_no AND s.cdc_last_modified >= o.cdc_last_modified"""

UNKEYED_NET_ROWS = f"""
    SELECT {SCAN_COLUMNS}, count(*) FILTER ({IS_LIVE}) AS added_count,
        count(*) FILTER (op = 'D') AS deleted_count, added_count - deleted_count AS net_count
    FROM {events("scan_log")} GROUP BY {SCAN_COLUMNS} HAVING net_count > 0"""

RENUMBERED_KEY_RESOLUTION = f"""
    WITH RECURSIVE links AS (
        SELECT former_no, order_no FROM {latest_rows_sql("order_log", "former_no", "former_no <> order_no")}),
    ended(former_no, final_order_no, hop_count) AS (
        SELECT former_no, order_no, CAST(1 AS BIGINT) FROM links
        WHERE order_no NOT IN (SELECT former_no FROM links)
        UNION ALL
        SELECT links.former_no, final_order_no, hop_count + 1
        FROM links JOIN ended ON links.order_no = ended.former_no)
    SELECT former_no AS old_order_no, final_order_no, hop_count, hop_count IS NULL AS in_cycle
    FROM links LEFT JOIN ended USING (former_no)"""
