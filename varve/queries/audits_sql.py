"""The results of :mod:`varve.queries.audits`, stated in DuckDB SQL."""

from itertools import combinations

from varve.queries.mill import LOGGED_TABLES, ORDERS, SCANS
from varve.queries.mill_sql import (
    EVENT_DATE,
    IS_LIVE,
    LIVE_OPS,
    ORDER_COLUMNS,
    SCAN_COLUMNS,
    all_tables_sql,
    calendar,
    events,
    latest_rows_sql,
    snapshot_sql,
    daily_snapshots_sql,
)

CONSUMED_FILE_LEDGER = f"""
    SELECT table_path, cdc_filename, count(*) AS row_count,
        count(DISTINCT cdc_file_seq) AS record_count,
        count(*) - count(cdc_file_seq) AS unsequenced_rows,
        row_count - record_count - unsequenced_rows AS repeated_rows,
        min(cdc_file_seq) AS first_seq, max(cdc_file_seq) AS last_seq,
        coalesce(CAST(last_seq[-64:] AS DOUBLE) >= record_count, false) AS has_holes
    FROM {all_tables_sql("log")} GROUP BY table_path, cdc_filename"""

NEWEST_SEQUENCE_MATCH = f"""
    WITH marked AS (
        SELECT *, max(cdc_file_seq) OVER (PARTITION BY order_no) AS newest FROM order_log)
    SELECT order_no, op, cdc_filename, cdc_file_seq, cdc_file_seq < newest AS is_stale
    FROM marked WHERE {IS_LIVE} AND cdc_file_seq IN (SELECT newest FROM marked)"""

OP_SEQUENCE_AUDIT = f"""
    WITH pairs AS (
        SELECT *, lag(op) OVER w AS previous_op, lag(cdc_file_seq) OVER w AS previous_seq,
            coalesce(lag(op) OVER w IN {LIVE_OPS}, false) AS existed
        FROM {events("order_log")}
        WINDOW w AS (PARTITION BY order_no ORDER BY cdc_file_seq, cdc_filename))
    SELECT order_no, op, cdc_filename, cdc_file_seq,
        CASE WHEN op = 'I' AND existed THEN 'insert_on_existing'
            WHEN op = 'U' AND NOT existed THEN 'update_on_absent'
            WHEN op = 'D' AND NOT existed THEN 'delete_on_absent'
            WHEN NOT {IS_LIVE} AND op IS DISTINCT FROM 'D' THEN 'unknown_op' END AS finding,
        previous_op, previous_seq
    FROM pairs WHERE finding IS NOT NULL"""

_STORED_DATES = "(SELECT DISTINCT cdc_snapshot_date FROM order_snapshots)"

SNAPSHOT_DRIFT_AUDIT = f"""
    WITH counted AS (
        SELECT *, [{ORDER_COLUMNS}] AS content,
            count(*) OVER (PARTITION BY cdc_snapshot_date, order_no) AS copies
        FROM order_snapshots WHERE op = 'S' AND cdc_file_seq IS NOT NULL),
    expected AS (
        SELECT *, [{ORDER_COLUMNS}] AS content
        FROM {daily_snapshots_sql(_STORED_DATES, "order_log", "order_no")})
    SELECT coalesce(s.cdc_snapshot_date, e.cdc_snapshot_date) AS cdc_snapshot_date,
        coalesce(s.order_no, e.order_no) AS order_no,
        CASE WHEN s.op IS NULL THEN 'missing' WHEN e.op IS NULL THEN 'ghost'
            WHEN s.cdc_file_seq <> e.cdc_file_seq OR s.cdc_filename <> e.cdc_filename THEN 'stale'
            WHEN s.content IS DISTINCT FROM e.content THEN 'altered'
            WHEN copies > 1 THEN 'repeated' END AS finding,
        coalesce(copies, 0) AS stored_rows,
        s.cdc_file_seq AS stored_seq, e.cdc_file_seq AS expected_seq
    FROM {latest_rows_sql("counted", "cdc_snapshot_date, order_no")} s FULL JOIN expected e
        ON s.cdc_snapshot_date = e.cdc_snapshot_date AND s.order_no IS NOT DISTINCT FROM e.order_no
    WHERE finding IS NOT NULL"""

_RELOAD = f"(SELECT max(cdc_last_modified) FROM {events('line_log')} WHERE op = 'L')"

RELOAD_RECONCILIATION = f"""
    WITH lines AS (SELECT *, [sku, size_cd, line_qty] AS content FROM line_log)
    SELECT coalesce(l.order_no, p.order_no) AS order_no, coalesce(l.line_no, p.line_no) AS line_no,
        coalesce(l.content, p.content)[1] AS sku, coalesce(l.content, p.content)[2] AS size_cd,
        coalesce(l.content, p.content)[3] AS line_qty,
        CASE WHEN p.op IS NULL THEN 'insert' WHEN l.op IS NULL THEN 'delete' ELSE 'update' END
            AS lost_change
    FROM {latest_rows_sql("lines", "order_no, line_no", f"op = 'L' AND cdc_last_modified = {_RELOAD}")} l
    FULL JOIN {snapshot_sql("lines", "order_no, line_no", f"cdc_last_modified < {_RELOAD}")} p
        ON l.order_no IS NOT DISTINCT FROM p.order_no AND l.line_no IS NOT DISTINCT FROM p.line_no
    WHERE l.content IS DISTINCT FROM p.content"""

DAILY_CHANGE_COUNTS = f"""
    WITH logs AS (SELECT DISTINCT *, {EVENT_DATE} AS event_date FROM {all_tables_sql("log")}),
    days AS (
        SELECT table_path, CAST(
            unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY)) AS DATE)
            AS event_date
        FROM logs GROUP BY table_path)
    SELECT table_path, event_date,
        count(*) FILTER (op = 'L') AS load_rows, count(*) FILTER (op = 'I') AS insert_rows,
        count(*) FILTER (op = 'U') AS update_rows, count(*) FILTER (op = 'D') AS delete_rows,
        count(cdc_filename) - load_rows - insert_rows - update_rows - delete_rows AS other_rows,
        count(DISTINCT cdc_filename) AS file_count
    FROM days LEFT JOIN logs USING (table_path, event_date) GROUP BY table_path, event_date"""

DAILY_ROW_BALANCE = f"""
    WITH states AS {daily_snapshots_sql(calendar("order_log"), "order_log", "order_no")},
    pairs AS (
        SELECT coalesce(n.cdc_snapshot_date, o.cdc_snapshot_date + 1) AS cdc_snapshot_date,
            o.op AS opened, n.op AS closed
        FROM states o FULL JOIN states n ON o.cdc_snapshot_date + 1 = n.cdc_snapshot_date
            AND o.order_no IS NOT DISTINCT FROM n.order_no)
    SELECT cdc_snapshot_date AS event_date, count(opened) AS opening_rows,
        count(closed) FILTER (opened IS NULL) AS gained_rows,
        count(opened) FILTER (closed IS NULL) AS lost_rows, count(closed) AS closing_rows
    FROM {calendar("order_log")} LEFT JOIN pairs USING (cdc_snapshot_date) GROUP BY ALL"""

MOST_CHANGED_KEYS = f"""
    WITH counts AS (
        SELECT {EVENT_DATE} AS event_date, order_no, count(*) AS change_count
        FROM (SELECT DISTINCT * FROM order_log) GROUP BY ALL)
    SELECT event_date,
        CAST(row_number() OVER (
            PARTITION BY event_date ORDER BY change_count DESC, order_no NULLS LAST) AS INT)
            AS key_rank,
        order_no, change_count,
        change_count / sum(change_count) OVER (PARTITION BY event_date) AS day_share
    FROM counts QUALIFY key_rank <= 10"""


def _column_profile_sql(table_path: str, log_table: str, column: str) -> str:
    live_rows = f"(SELECT DISTINCT * FROM {log_table} WHERE {IS_LIVE})"
    return f"""
        SELECT '{table_path}' AS table_path, '{column}' AS column_name, count(*) AS row_count,
            count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
            count(*) FILTER (regexp_full_match({column}, '-?[0-9]+')) AS integer_count,
            CAST(max(length({column})) AS INT) AS max_length,
            (SELECT {column} FROM {live_rows} WHERE {column} IS NOT NULL
                GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_value
        FROM {live_rows}"""


COLUMN_PROFILE = " UNION ALL ".join(
    _column_profile_sql(table.path, f"{table.export}_log", column)
    for table in LOGGED_TABLES
    for column in table.columns
)


def _candidate_key_sql(columns: tuple[str, ...]) -> str:
    return f"""
        SELECT {list(columns)} AS members,
            count(DISTINCT [{", ".join(columns)}]) AS distinct_count,
            count(*) - distinct_count AS surplus_rows,
            count(*) FILTER ({" || ".join(columns)} IS NULL) AS null_rows,
            surplus_rows = 0 AND null_rows = 0 AS is_key
        FROM tuples"""


_CANDIDATE_KEY_CHECKS = " UNION ALL ".join(
    _candidate_key_sql(cols)
    for size in (1, 2, 3)
    for cols in combinations(sorted(SCANS.columns), size)
)

CANDIDATE_KEY_SEARCH = f"""
    WITH tuples AS (SELECT DISTINCT {SCAN_COLUMNS} FROM scan_log WHERE op IN ('L', 'I')),
    tested AS ({_CANDIDATE_KEY_CHECKS})
    SELECT array_to_string(members, ',') AS column_set, * EXCLUDE (members),
        is_key AND NOT EXISTS (
            FROM tested part WHERE part.is_key AND len(part.members) < len(whole.members)
                AND list_has_all(whole.members, part.members)) AS is_minimal
    FROM tested whole"""

COLUMN_TYPE_INFERENCE = rf"""
    WITH cells AS (
        SELECT table_path, split_part(cell, '=', 1) AS column_name,
            trim(cell[len(column_name) + 2:], ' ') AS text
        FROM (
            SELECT table_path, unnest(cells) AS cell
            FROM (SELECT DISTINCT * FROM {all_tables_sql("log")} WHERE {IS_LIVE}))),
    forms AS (
        SELECT table_path, column_name, CASE
            WHEN regexp_full_match(text, '-?(0|[1-9]\d*)(\.\d+)?') THEN 'number'
            WHEN NOT regexp_matches(text, '^\d{{4}}-\d\d-\d\d') OR text LIKE '0000%'
                OR try_cast(text[:10] AS DATE) IS NULL THEN 'string'
            WHEN len(text) = 10 THEN 'date'
            WHEN regexp_full_match(text[11:], ' ([01]\d|2[0-3])(:[0-5]\d){{2}}(\.\d{{1,6}})?')
                THEN 'timestamp_ntz' END AS kind,
            len(ltrim(split_part(text, '.', 1), '-0')) AS digits,
            len(rtrim(split_part(text, '.', 2), '0')) AS scale, count(*) AS n
        FROM cells GROUP BY ALL),
    types(place, name, most_digits, most_scale) AS (
        VALUES (1, 'tinyint', 2, 0), (2, 'smallint', 4, 0), (3, 'int', 9, 0), (4, 'bigint', 18, 0),
            (9001, 'date', NULL, NULL), (9002, 'timestamp_ntz', NULL, NULL),
            (9003, 'string', NULL, NULL)
        UNION ALL
        SELECT 100 * p + s, 'decimal(' || p || ',' || s || ')', p - s, s
        FROM range(1, 39) a(p) JOIN range(39) b(s) ON s <= p),
    fits AS (
        SELECT table_path, column_name, place, name, sum(n)::BIGINT AS filled_rows,
            (sum(n) FILTER (name IN ('string', kind)
                OR kind = 'number' AND digits <= most_digits AND scale <= most_scale))::BIGINT
                AS fitting
        FROM forms, types GROUP BY ALL)
    SELECT table_path, column_name, arg_min(name, place) AS suggested_type, filled_rows,
        filled_rows - arg_min(fitting, place) AS misfit_rows
    FROM fits WHERE fitting >= 0.95 * filled_rows GROUP BY table_path, column_name, filled_rows"""

KEY_VARIANT_AUDIT = rf"""
    WITH orders AS (
        SELECT *, [regexp_replace(upper(trim(order_no, ' ')), '(^|\D)0*(\d)', '\1\2', 'g')]
            AS plain_key
        FROM {snapshot_sql("order_log", "order_no")})
    SELECT order_no, plain_key, count(*) OVER (PARTITION BY plain_key) AS variant_count,
        row_number() OVER (PARTITION BY plain_key ORDER BY cdc_file_seq DESC, cdc_filename DESC) = 1
            AS is_newest
    FROM orders QUALIFY variant_count > 1"""


def _digest_sql(columns: tuple[str, ...]) -> str:
    hash_input = " || ".join(
        f"coalesce(len({name}) || ':' || {name}, '-')" for name in sorted(columns)
    )
    return f"CAST('0x' || md5({hash_input})[:15] AS BIGINT)"


SNAPSHOT_CHECKSUMS = f"""
    SELECT {_digest_sql(ORDERS.keys)} % 256 AS bucket, count(*) AS row_count,
        CAST(sum({_digest_sql(ORDERS.columns)}) % {16**15} AS BIGINT) AS checksum
    FROM {snapshot_sql("order_log", "order_no")} GROUP BY bucket"""
