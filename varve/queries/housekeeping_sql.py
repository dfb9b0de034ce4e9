"""The results of :mod:`varve.queries.housekeeping`, stated in DuckDB SQL."""

from varve.queries.mill_sql import EVENT_DATE, EVENT_TIME, events, latest_rows_sql

_IS_DATA_FILE = (
    "(ends_with(object_path, '.parquet') AND NOT regexp_matches(object_path, '(^|/)_'))"
)
_LOG_PARTITION_PATTERN = (
    r"/cdc_year=0*([1-9]\d{0,3})/cdc_month=0*(\d\d?)/cdc_day=0*(\d\d?)/[^/]*$"
)
_LOG_DAY = f"""try(make_date(
    try_cast(regexp_extract(object_path, '{_LOG_PARTITION_PATTERN}', 1) AS INT),
    try_cast(regexp_extract(object_path, '{_LOG_PARTITION_PATTERN}', 2) AS INT),
    try_cast(regexp_extract(object_path, '{_LOG_PARTITION_PATTERN}', 3) AS INT)))"""
_SNAPSHOT_FILE_PATTERN = (
    r"^store://snapshot/(.*)/cdc_snapshot_date=(\d{4}-\d\d-\d\d)/[^/]*$"
)
_SNAPSHOT_DAY = (
    f"try_cast(regexp_extract(object_path, '{_SNAPSHOT_FILE_PATTERN}', 2) AS DATE)"
)

LOG_FILES = f"""(
    SELECT *, regexp_extract(object_path, '^store://event-log/(.*?)/cdc_year=', 1) AS table_path,
        CASE WHEN len(string_split(object_path, '/')) = len(string_split(table_path, '/')) + 7
            THEN {_LOG_DAY} END AS day
    FROM lake_objects
    WHERE {_IS_DATA_FILE} AND regexp_matches(object_path, '^store://event-log/.*/cdc_year='))"""

_SNAPSHOT_FILES = f"""(
    SELECT *, regexp_extract(object_path, '{_SNAPSHOT_FILE_PATTERN}', 1) AS table_path,
        {_SNAPSHOT_DAY} AS cdc_snapshot_date
    FROM lake_objects WHERE {_IS_DATA_FILE} AND cdc_snapshot_date IS NOT NULL)"""

EVENT_LOG_RETENTION = f"""
    SELECT * FROM {events("order_log")} WHERE {EVENT_DATE} >= DATE '2023-12-18'
    UNION ALL FROM {latest_rows_sql("order_log", "order_no", f"{EVENT_DATE} < DATE '2023-12-18'")}"""

DELETED_KEY_PURGE = f"""
    SELECT order_no, {EVENT_TIME} AS deleted_at,
        (SELECT count(*) FROM order_log r WHERE r.order_no = k.order_no) AS log_rows_removed,
        (SELECT count(*) FROM order_snapshots r WHERE r.order_no = k.order_no)
            AS snapshot_rows_removed
    FROM {latest_rows_sql("order_log", "order_no")} k
    WHERE order_no IS NOT NULL AND op = 'D' AND {EVENT_DATE} < DATE '2023-12-25'"""

EVENT_LOG_TABLE_DISCOVERY = f"""
    SELECT table_path, count(*) AS file_count, CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
        count(DISTINCT day) AS day_count, min(day) AS first_day, max(day) AS last_day,
        'store://snapshot/' || table_path AS snapshot_folder
    FROM {LOG_FILES} GROUP BY table_path"""

SNAPSHOT_RUN_PLAN = f"""
    WITH facts AS (
        SELECT table_path,
            EXISTS (FROM lake_objects WHERE ends_with(object_path, '.parquet')
                AND starts_with(object_path, 'store://snapshot/' || table_path || '/'))
                AS has_parquet,
            (SELECT max(cdc_snapshot_date) FROM {_SNAPSHOT_FILES} s
                WHERE s.table_path = t.table_path AND size_bytes > 0
                    AND cdc_snapshot_date < DATE '2024-01-01') AS last_snapshot_date
        FROM (SELECT DISTINCT table_path FROM {LOG_FILES}) t)
    SELECT *, if(last_snapshot_date = DATE '2023-12-31', 'incremental', 'rebuild') AS run_mode
    FROM facts"""

SMALL_FILE_REPORT = f"""
    SELECT regexp_replace(object_path, '/[^/]*$', '') AS folder_path, count(*) AS file_count,
        CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
        greatest((total_bytes + 134217727) // 134217728, 1) AS target_files,
        max(modified_at) AS last_written
    FROM lake_objects WHERE {_IS_DATA_FILE} AND starts_with(object_path, 'store://event-log/')
    GROUP BY folder_path HAVING file_count > target_files"""

SNAPSHOT_CALENDAR_AUDIT = f"""
    WITH files AS (FROM {_SNAPSHOT_FILES} WHERE size_bytes > 0),
    days AS (
        SELECT table_path, CAST(unnest(
            generate_series(min(cdc_snapshot_date), DATE '2023-12-31', INTERVAL 1 DAY)) AS DATE)
            AS cdc_snapshot_date
        FROM files GROUP BY table_path)
    SELECT table_path, cdc_snapshot_date,
        if(count(object_path) = 0, 'missing', 'repeated') AS finding,
        count(object_path) AS file_count,
        CAST(coalesce(sum(size_bytes), 0) AS BIGINT) AS total_bytes
    FROM days LEFT JOIN files USING (table_path, cdc_snapshot_date)
    GROUP BY table_path, cdc_snapshot_date HAVING file_count <> 1"""

SNAPSHOT_RETENTION_PLAN = f"""
    SELECT table_path, cdc_snapshot_date,
        CASE WHEN rank() OVER (PARTITION BY table_path ORDER BY cdc_snapshot_date DESC) <= 7
                THEN 'keep_recent'
            WHEN cdc_snapshot_date = max(cdc_snapshot_date) OVER (
                PARTITION BY table_path, last_day(cdc_snapshot_date)) THEN 'keep_month_end'
            ELSE 'expire' END AS verdict,
        count(*) AS file_count, CAST(sum(size_bytes) AS BIGINT) AS total_bytes
    FROM {_SNAPSHOT_FILES} GROUP BY table_path, cdc_snapshot_date"""

SNAPSHOT_GROWTH_FORECAST = f"""
    WITH points AS (
        SELECT table_path, cdc_snapshot_date - DATE '2024-01-31' AS x, max(size_bytes) AS y
        FROM {_SNAPSHOT_FILES} WHERE size_bytes > 0 GROUP BY ALL)
    SELECT table_path, count(*) AS date_count, regr_slope(y, x) AS bytes_per_day,
        regr_intercept(y, x) AS forecast_bytes
    FROM points GROUP BY table_path HAVING date_count >= 3"""

FAILED_WRITE_LEFTOVERS = f"""
    SELECT object_path,
        CASE WHEN regexp_matches(object_path, '(^|/)_temporary(/|$)') THEN 'temporary'
            WHEN NOT {_IS_DATA_FILE} THEN NULL
            WHEN size_bytes = 0 THEN 'empty_file'
            WHEN if(starts_with(object_path, 'store://event-log/'), {_LOG_DAY}, {_SNAPSHOT_DAY})
                IS NULL THEN 'bad_folder' END AS finding,
        size_bytes, modified_at
    FROM lake_objects WHERE finding IS NOT NULL"""
