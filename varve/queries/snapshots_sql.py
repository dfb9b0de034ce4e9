"""The results of :mod:`varve.queries.snapshots`, stated in DuckDB SQL."""

from varve.queries.mill_sql import (
    EVENT_DATE,
    LINE_COLUMNS,
    IS_LIVE,
    all_tables_sql,
    calendar,
    snapshot_sql,
    daily_snapshots_sql,
    run_date_snapshots_sql,
)

_TODAY = "DATE '2024-01-01'"
_YESTERDAY = "DATE '2023-12-31'"
_PREFER_LOG_ORDER = ", from_log DESC"


def _snapshot_input_sql(
    table: str, start_date: str, run_date: str = _TODAY, rebuild: str = "true"
) -> str:
    """Return SQL for the previous day's snapshot plus events from ``start_date`` to ``run_date``.

    If that snapshot has no rows, select the log rows matching the ``rebuild`` predicate instead.
    """
    return f"""(
        WITH stored AS (
            SELECT * EXCLUDE (cdc_snapshot_date), false AS from_log FROM {table}_snapshots
            WHERE op = 'S' AND cdc_snapshot_date = {run_date} - 1)
        FROM stored UNION ALL
        SELECT *, true FROM {table}_log
        WHERE CASE WHEN EXISTS (FROM stored) THEN {EVENT_DATE} BETWEEN {start_date} AND {run_date}
            ELSE {rebuild} END)"""


def _keyed_snapshot_sql(
    relation: str, key: str, run_date: str = _TODAY, where: str = "true"
) -> str:
    return f"""
        SELECT * EXCLUDE (from_log), {run_date} AS cdc_snapshot_date
        FROM {snapshot_sql(relation, key, where, _PREFER_LOG_ORDER)}"""


EVENT_LOG_TO_SNAPSHOT = f"SELECT * FROM {run_date_snapshots_sql(all_tables_sql('log'))}"

SNAPSHOT_REBUILD = f"SELECT *, {_TODAY} AS cdc_snapshot_date FROM {snapshot_sql('order_log', 'order_no')}"

SNAPSHOT_COMPOSITE_KEY = _keyed_snapshot_sql(
    _snapshot_input_sql("line", _TODAY), "order_no, line_no"
)

SNAPSHOT_INCREMENTAL = _keyed_snapshot_sql(
    _snapshot_input_sql("order", _TODAY), "order_no"
)

SNAPSHOT_INCREMENTAL_OVERLAP = _keyed_snapshot_sql(
    _snapshot_input_sql("order", _YESTERDAY), "order_no"
)

SNAPSHOT_UNKEYED_REBUILD = f"""
    SELECT * REPLACE ('S' AS op), {_TODAY} AS cdc_snapshot_date FROM (FROM scan_log WHERE {IS_LIVE})"""

SNAPSHOT_UNKEYED_INCREMENTAL = f"""
    SELECT * EXCLUDE (from_log) REPLACE ('S' AS op), {_TODAY} AS cdc_snapshot_date
    FROM (FROM {_snapshot_input_sql("scan", _TODAY)} WHERE {IS_LIVE})"""

SNAPSHOT_UNKEYED_OVERLAP = _keyed_snapshot_sql(
    _snapshot_input_sql("scan", _YESTERDAY), "cdc_filename, cdc_file_seq", where=IS_LIVE
)

_SINCE_RELOAD_FILTER = """cdc_last_modified >= (
    SELECT coalesce(max(cdc_last_modified), '') FROM line_log
    WHERE op = 'L' AND cdc_file_seq IS NOT NULL)"""

SNAPSHOT_FROM_LATEST_RELOAD = f"""
    SELECT *, {_TODAY} AS cdc_snapshot_date
    FROM {snapshot_sql("line_log", "order_no, line_no", _SINCE_RELOAD_FILTER)}"""

_RERUN_INPUT = _snapshot_input_sql(
    "order", _YESTERDAY, _YESTERDAY, rebuild=f"{EVENT_DATE} <= {_YESTERDAY}"
)

SNAPSHOT_RERUN = f"""
    SELECT * FROM order_snapshots WHERE cdc_snapshot_date <> {_YESTERDAY}
    UNION ALL {_keyed_snapshot_sql(_RERUN_INPUT, "order_no", _YESTERDAY)}"""

SNAPSHOT_BACKFILL = f"""
    SELECT cdc_snapshot_date, order_no, status_cd, order_qty, cdc_filename, cdc_file_seq
    FROM {daily_snapshots_sql(calendar("order_log"), "order_log", "order_no")}"""

SNAPSHOT_CATCH_UP_MISSED_DAYS = f"""
    WITH base AS (
        SELECT max(cdc_snapshot_date) AS base_date FROM line_snapshots
        WHERE op = 'S' AND cdc_snapshot_date < {_TODAY}),
    dates AS (
        SELECT base_date,
            CAST(unnest(generate_series(base_date + 1, {_TODAY}, INTERVAL 1 DAY)) AS DATE) AS day
        FROM base),
    input AS (
        SELECT day, s.* EXCLUDE (cdc_snapshot_date), false AS from_log
        FROM dates JOIN line_snapshots s ON cdc_snapshot_date = base_date AND op = 'S'
        UNION ALL
        SELECT day, l.*, true FROM dates JOIN line_log l ON {EVENT_DATE} > base_date AND {EVENT_DATE} <= day)
    SELECT day AS cdc_snapshot_date, {LINE_COLUMNS}, op, cdc_filename, cdc_file_seq
    FROM {snapshot_sql("input", "day, order_no, line_no", tie=_PREFER_LOG_ORDER)}"""

SNAPSHOT_OF_TYPED_EVENTS = """
    SELECT user_id, event_id, ts, event_type, value, props, 'S' AS op,
        (SELECT CAST(max(ts) AS DATE) FROM events) AS cdc_snapshot_date
    FROM events WHERE ts IS NOT NULL
    QUALIFY event_type IN ('signup', 'click', 'purchase', 'view') AND row_number() OVER (
        PARTITION BY user_id
        ORDER BY ts DESC, event_id DESC, event_type DESC NULLS LAST, value DESC NULLS LAST,
            props DESC NULLS LAST) = 1"""

EVENT_LOG_DAY_READ = f"SELECT * FROM order_log WHERE {EVENT_DATE} = {_TODAY}"

SNAPSHOT_PREVIOUS_DAY_READ = f"""
    SELECT * FROM order_snapshots WHERE op = 'S' AND cdc_snapshot_date = {_YESTERDAY}"""
