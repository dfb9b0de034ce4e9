"""The results of :mod:`varve.queries.staging`, stated in DuckDB SQL."""

from varve.queries.housekeeping_sql import LOG_FILES
from varve.queries.mill_sql import (
    STAGED_FILES,
    STAGED_RECORDS,
    STAGED_EVENTS,
    VALID_FILES,
    all_tables_sql,
    key_columns,
    snapshot_sql,
)

STAGING_MANIFEST = f"""
    SELECT file_path, table_path, file_name, file_kind, stamp_time, segment_no,
        'store://event-log/' || table_path || '/cdc_year=' || year(stamp_time)
            || '/cdc_month=' || month(stamp_time) || '/cdc_day=' || day(stamp_time) AS log_folder,
        strlen(file_text) AS size_bytes
    FROM {STAGED_FILES}"""

STAGING_TABLE_DISCOVERY = f"""
    WITH files AS (
        SELECT *, file_kind <> 'invalid' AND NOT EXISTS (
            FROM {all_tables_sql("log")} l
            WHERE l.table_path = f.table_path AND cdc_filename = file_path) AS is_pending
        FROM {STAGED_FILES} f)
    SELECT table_path,
        count(*) FILTER (file_kind = 'full_load') AS full_load_files,
        count(*) FILTER (file_kind = 'change') AS change_files,
        count(*) FILTER (file_kind = 'invalid') AS invalid_files,
        count(*) FILTER (is_pending) AS pending_files,
        CAST(coalesce(sum(strlen(file_text)) FILTER (is_pending), 0) AS BIGINT) AS pending_bytes,
        min(stamp_time) FILTER (is_pending) AS oldest_pending,
        'store://event-log/' || table_path AS log_folder
    FROM files GROUP BY table_path"""

STAGING_VALIDATION = f"""
    WITH records AS {STAGED_RECORDS}
    SELECT file_path, CAST(NULL AS BIGINT) AS record_no, 'bad_name' AS problem
    FROM {STAGED_FILES} WHERE file_kind = 'invalid'
    UNION ALL
    SELECT file_path, NULL, CASE WHEN record_count = 0 THEN 'no_records' ELSE 'no_op_column' END
    FROM {VALID_FILES}
    WHERE record_count = 0 OR (file_kind = 'change' AND NOT list_contains(header, 'op'))
    UNION ALL
    SELECT file_path, record_no,
        CASE WHEN len(fields) < len(header) THEN 'too_few_fields' ELSE 'too_many_fields' END
    FROM records WHERE len(fields) <> len(header)
    UNION ALL
    SELECT file_path, record_no, 'unknown_op' FROM records
    WHERE file_kind = 'change' AND list_contains(header, 'op')
        AND coalesce(fields[list_position(header, 'op')], '') NOT IN ('L', 'S', 'I', 'U', 'D')"""

HEADER_DRIFT_REPORT = f"""
    WITH files AS (
        SELECT table_path, header, stamp_time,
            first(header) OVER (PARTITION BY table_path ORDER BY stamp_time, file_path) AS baseline
        FROM {VALID_FILES} WHERE file_text <> '')
    SELECT table_path, array_to_string(header, ',') AS layout, count(*) AS file_count,
        min(stamp_time) AS first_stamp, max(stamp_time) AS last_stamp,
        list_sort(list_filter(header, lambda n: NOT list_contains(baseline, n))) AS added_columns,
        list_sort(list_filter(baseline, lambda n: NOT list_contains(header, n))) AS missing_columns
    FROM files GROUP BY table_path, header, baseline"""

RENAMED_COLUMN_DETECTION = f"""
    WITH columns AS (
        SELECT table_path, header, stamp_time, unnest(header) AS name FROM {VALID_FILES}),
    lifetimes AS (
        SELECT table_path, name, min(stamp_time) AS born, max(stamp_time) AS died
        FROM columns GROUP BY ALL),
    places AS (
        SELECT DISTINCT lifetimes.*,
            replace(',' || array_to_string(header, ',') || ',', ',' || name || ',', ',?,') AS place
        FROM columns JOIN lifetimes USING (table_path, name)),
    successions AS (
        SELECT table_path, earlier.name AS old_name, later.name AS new_name,
            earlier.died AS renamed_after, later.born AS renamed_by
        FROM places earlier JOIN places later USING (table_path, place)
        WHERE (earlier.born, earlier.name) < (later.born, later.name)
        QUALIFY row_number() OVER (
            PARTITION BY table_path, place, new_name ORDER BY earlier.born DESC, old_name DESC) = 1)
    SELECT DISTINCT * FROM successions WHERE renamed_after < renamed_by"""

FULL_LOAD_COMPLETENESS = f"""
    WITH loads AS (
        SELECT table_path, stamp_time AS load_stamp, count(*) AS segment_count,
            max(segment_no) AS highest_segment, list(segment_no) AS segments,
            CAST(sum(record_count) AS BIGINT) AS record_count
        FROM {VALID_FILES} WHERE file_kind = 'full_load' GROUP BY ALL),
    gaps AS (
        SELECT *, list_filter(
            range(1, highest_segment + 1), lambda n: NOT list_contains(segments, n)) AS missing
        FROM loads)
    SELECT table_path, load_stamp, segment_count, highest_segment, len(missing) AS missing_segments,
        CAST(missing[1] AS INT) AS first_missing, record_count
    FROM gaps"""

LATE_FILE_AUDIT = f"""
    WITH changes AS (FROM {STAGED_FILES} WHERE file_kind = 'change')
    SELECT * FROM (
        SELECT file_path, table_path, stamp_time,
            CAST(floor((epoch_us(arrived_at) - epoch_us(stamp_time)) / 1000) AS BIGINT) AS lag_ms,
            EXISTS (FROM changes o WHERE o.table_path = f.table_path
                AND o.stamp_time > f.stamp_time AND o.arrived_at < f.arrived_at) AS overtaken,
            CAST(arrived_at AS DATE) > CAST(stamp_time AS DATE) AS missed_day
        FROM changes f)
    WHERE overtaken OR missed_day"""

RESENT_FILE_DETECTION = f"""
    SELECT file_path, table_path,
        first(file_path) OVER (PARTITION BY table_path, file_text ORDER BY stamp_time)
            AS original_path,
        record_count
    FROM {VALID_FILES} WHERE file_kind = 'change' AND record_count > 0
    QUALIFY file_path <> original_path"""

RESENT_FILE_IMPACT = f"""
    WITH keyed AS (
        SELECT *, list_filter(
            cells, lambda cell: list_contains(key_columns, split_part(cell, '=', 1))) AS key
        FROM {STAGED_EVENTS} JOIN {key_columns(STAGED_FILES)} USING (table_path)
        WHERE len(key_columns) > 0),
    resent AS (SELECT file_path FROM ({RESENT_FILE_DETECTION})),
    sound AS {snapshot_sql("keyed", "table_path, key", "cdc_filename NOT IN (FROM resent)")},
    actual AS {snapshot_sql("keyed", "table_path, key")}
    SELECT table_path, key,
        CASE WHEN sound.op IS NULL THEN 'revived' WHEN actual.op IS NULL THEN 'lost'
            ELSE 'reverted' END AS harm,
        list_sort(list_distinct([
            split_part(cell, '=', 1) FOR cell IN list_concat(sound.cells, actual.cells)
            IF list_contains(sound.cells, cell) <> list_contains(actual.cells, cell)
        ])) AS changed_columns,
        sound.cdc_file_seq AS sound_seq, actual.cdc_file_seq AS replayed_seq
    FROM sound FULL JOIN actual USING (table_path, key)
    WHERE harm <> 'reverted' OR len(changed_columns) > 0"""

OVERLAP_SIZING = f"""
    WITH files AS (
        SELECT table_path, record_count,
            greatest(date_diff('day', stamp_time::DATE, arrived_at::DATE), 0) AS days_late
        FROM {VALID_FILES} WHERE file_kind = 'change')
    SELECT table_path, CAST(overlap AS INT) AS overlap_days,
        CAST(sum(if(days_late <= overlap, record_count, 0)) AS BIGINT) AS caught_records,
        CAST(sum(if(days_late > overlap, record_count, 0)) AS BIGINT) AS missed_records
    FROM files JOIN (
        SELECT table_path, unnest(range(max(days_late) + 1)) AS overlap FROM files GROUP BY 1)
        USING (table_path)
    GROUP BY table_path, overlap"""

_ALL_TABLES = (
    f"(SELECT table_path FROM {STAGED_FILES} UNION SELECT table_path FROM {LOG_FILES})"
)

REGISTRY_KEY_LOOKUP = (
    f"SELECT *, len(key_columns) > 0 AS has_key FROM {key_columns(_ALL_TABLES)}"
)

REGISTRY_KEY_AUDIT = f"""
    SELECT table_path, key_column, count(DISTINCT file_path) AS file_count,
        count(DISTINCT file_path) FILTER (NOT list_contains(header, key_column)) AS files_lacking,
        count(*) AS record_count,
        count(*) FILTER (fields[list_position(header, key_column)] IS NULL) AS null_records
    FROM {STAGED_RECORDS}
    JOIN (SELECT table_path, unnest(key_columns) AS key_column FROM {key_columns(STAGED_FILES)})
        USING (table_path)
    GROUP BY ALL"""
