"""DuckDB SQL fragments over the mill's exported tables, shared by the other ``_sql`` modules."""

from collections.abc import Sequence

from varve.queries.mill import LINES, LOGGED_TABLES, ORDERS, SCANS

ORDER_COLUMNS = ", ".join(ORDERS.columns)
LINE_COLUMNS = ", ".join(LINES.columns)
SCAN_COLUMNS = ", ".join(SCANS.columns)
LINEAGE_COLUMNS = (
    "cdc_filename, cdc_file_seq, cdc_last_modified, cdc_year, cdc_month, cdc_day"
)

LIVE_OPS = "('L', 'S', 'I', 'U')"
IS_LIVE = f"coalesce(op IN {LIVE_OPS}, false)"
EVENT_DATE = "make_date(cdc_year, cdc_month, cdc_day)"
EVENT_TIME = "CAST(cdc_last_modified AS TIMESTAMP)"

STAGED_FILES = r"""(
    WITH named AS (
        SELECT *,
            regexp_extract(file_path, '(?s)^store://staging/(.*)/[^/]*$', 1) AS table_path,
            regexp_extract(file_path, '[^/]*$') AS file_name,
            regexp_extract(file_name, '\d{8}-\d{9}') AS stamp,
            CASE WHEN stamp[10:11] < '24' AND stamp[1:4] > '0000'
                THEN CAST(try_strptime(stamp, '%Y%m%d-%H%M%S%g') AS TIMESTAMP) END AS parsed
        FROM staging_files)
    SELECT * EXCLUDE (parsed),
        CASE WHEN parsed IS NULL THEN 'invalid'
            WHEN file_name = stamp || '.csv' THEN 'change'
            WHEN regexp_full_match(file_name, 'FULLLOAD-\d{8}-\d{9}-LOAD\d{8}\.csv')
                THEN 'full_load'
            ELSE 'invalid' END AS file_kind,
        CASE WHEN file_kind <> 'invalid' THEN parsed END AS stamp_time,
        CASE WHEN file_kind = 'full_load' THEN CAST(file_name[-12:-5] AS INT) END AS segment_no
    FROM named)"""


def _fields(line_expr: str) -> str:
    return f"""list_transform(
        regexp_extract_all({line_expr} || ',', '((?:"[^"]*"|[^",])*),', 1),
        lambda f: nullif(CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END, ''))"""


VALID_FILES = rf"""(
    WITH split AS (
        SELECT *, list_filter(
            regexp_extract_all(file_text, '((?:"[^"]*"|[^"\n])*?)(?:\r?\n|$)', 1),
            lambda line: line <> '') AS lines
        FROM {STAGED_FILES} WHERE file_kind <> 'invalid')
    SELECT *, {_fields("lower(lines[1])")} AS header, greatest(len(lines) - 1, 0) AS record_count
    FROM split)"""

STAGED_RECORDS = f"""(
    SELECT *, {_fields("line")} AS fields
    FROM (SELECT file_path, table_path, file_kind, stamp, stamp_time, header,
            unnest(lines[2:]) AS line, unnest(range(record_count)) AS record_no
        FROM {VALID_FILES}))"""

STAGED_EVENTS = f"""(
    SELECT table_path,
        if(file_kind = 'full_load', 'L', fields[list_position(header, 'op')]) AS op,
        file_path AS cdc_filename,
        stamp || lpad(CAST(record_no AS VARCHAR), 64, '0') AS cdc_file_seq,
        strftime(stamp_time, '%Y-%m-%d %H:%M:%S.%g') AS cdc_last_modified,
        CAST(year(stamp_time) AS INT) AS cdc_year,
        CAST(month(stamp_time) AS INT) AS cdc_month,
        CAST(day(stamp_time) AS INT) AS cdc_day,
        list_sort(list_filter(
            list_transform(header, lambda name, n: nullif(name, 'op') || '=' || fields[n]),
            lambda cell: cell IS NOT NULL)) AS cells,
        header, fields
    FROM {STAGED_RECORDS})"""


def staged_log_sql(table_path: str, columns: Sequence[str]) -> str:
    """Return SQL for one table's staged records in the event log schema."""
    select_list = ", ".join(
        f"fields[list_position(header, '{name}')] AS {name}" for name in columns
    )
    return f"""(
        SELECT {select_list}, op, {LINEAGE_COLUMNS} FROM {STAGED_EVENTS} WHERE table_path = '{table_path}')"""


def all_tables_sql(export_suffix: str) -> str:
    """Return SQL for the union of all logs or all snapshots, with ``table_path`` and ``cells``."""
    selects = []
    for table in LOGGED_TABLES:
        cells = ", ".join(f"'{name}=' || {name}" for name in table.columns)
        selects.append(f"""
            SELECT '{table.path}' AS table_path, * EXCLUDE ({", ".join(table.columns)}),
                list_sort(list_filter([{cells}], lambda cell: cell IS NOT NULL)) AS cells
            FROM {table.export}_{export_suffix}""")
    return f"({' UNION ALL '.join(selects)})"


def events(log: str) -> str:
    """Return SQL for a log's distinct rows with a non-null ``cdc_file_seq``."""
    return f"(SELECT DISTINCT * FROM {log} WHERE cdc_file_seq IS NOT NULL)"


def latest_rows_sql(relation: str, key: str, where: str = "true", tie: str = "") -> str:
    """Return SQL for the latest row per key among the rows matching ``where``."""
    return f"""(
        SELECT * FROM {relation} WHERE cdc_file_seq IS NOT NULL AND {where}
        QUALIFY row_number() OVER (
            PARTITION BY {key} ORDER BY cdc_file_seq DESC, cdc_filename DESC {tie}) = 1)"""


def snapshot_sql(relation: str, key: str, where: str = "true", tie: str = "") -> str:
    """Return SQL that keeps each key's latest row if it is live, with ``op`` set to ``S``."""
    return f"(SELECT * REPLACE ('S' AS op) FROM {latest_rows_sql(relation, key, where, tie)} WHERE {IS_LIVE})"


def daily_snapshots_sql(dates: str, log: str, key: str) -> str:
    """Return SQL that rebuilds a snapshot from the log per ``cdc_snapshot_date`` in ``dates``."""
    events_by_date = (
        f"(SELECT * FROM {dates} JOIN {log} ON {EVENT_DATE} <= cdc_snapshot_date)"
    )
    return snapshot_sql(events_by_date, f"cdc_snapshot_date, {key}")


def calendar(log: str) -> str:
    """Return SQL for a ``cdc_snapshot_date`` date spine from a log's first event to its last."""
    return f"""(
        SELECT CAST(unnest(generate_series(min({EVENT_DATE}), max({EVENT_DATE}), INTERVAL 1 DAY)) AS DATE)
            AS cdc_snapshot_date
        FROM {log} WHERE cdc_file_seq IS NOT NULL)"""


def key_columns(relation: str) -> str:
    """Return SQL for the registered ``key_columns`` of each ``table_path`` in a relation."""
    return f"""(
        SELECT table_path, list_sort(list_distinct(list(lower(column_name)))) AS key_columns
        FROM (SELECT DISTINCT table_path, string_split(table_path, '/') AS parts FROM {relation})
        LEFT JOIN key_registry ON table_name = parts[-1]
            AND (db_name IS NULL OR db_name = parts[1])
            AND (schema_name IS NULL OR schema_name = parts[2])
        GROUP BY table_path)"""


def run_date_snapshots_sql(logs: str) -> str:
    """Return SQL for the 2024-01-01 snapshots. ``logs`` must have ``table_path`` and ``cells``."""
    key_expr = "list_filter(cells, lambda cell: list_contains(key_columns, split_part(cell, '=', 1)))"
    return f"""(
        WITH logs AS (SELECT *, true AS from_log FROM {logs}),
        stored AS (
            SELECT * EXCLUDE (cdc_snapshot_date), false AS from_log FROM {all_tables_sql("snapshots")}
            WHERE op = 'S' AND cdc_snapshot_date = DATE '2023-12-31'
                AND table_path IN (SELECT table_path FROM logs)),
        input AS (
            FROM stored UNION ALL BY NAME
            FROM logs
            WHERE {EVENT_DATE} = DATE '2024-01-01' OR table_path NOT IN (SELECT table_path FROM stored)),
        keyed AS (SELECT *, {key_expr} AS key FROM input JOIN {key_columns("logs")} USING (table_path)),
        kept AS (
            FROM keyed WHERE len(key_columns) = 0 UNION ALL
            FROM {latest_rows_sql("keyed", "table_path, key", "len(key_columns) > 0", ", from_log DESC")})
        SELECT table_path, 'S' AS op, {LINEAGE_COLUMNS}, DATE '2024-01-01' AS cdc_snapshot_date, cells
        FROM (FROM kept WHERE {IS_LIVE}))"""
