"""DuckDB reference SQL for the loading queries."""

from seriesflow.queries.inputs_sql import (
    FEED_RECORDS,
    IS_COMPLETE,
    TEST_RECORDS,
    TRAIN_RECORDS,
    WHITE_SPACE,
    parse_integer_sql,
    parse_timestamp_sql,
)

LOAD_TRAIN_CSV = f"""
WITH {TRAIN_RECORDS}
SELECT *, {IS_COMPLETE} AS complete FROM train_records
"""

LOAD_TEST_CSV = f"""
WITH {TEST_RECORDS}
SELECT file_id, line_no, row_number() OVER (ORDER BY file_id, line_no) AS pos,
       id, date_time, junction
FROM test_records
"""

INFER_CSV_TYPES = rf"""
WITH {TRAIN_RECORDS},
file_columns AS (
    SELECT file_id, unnest(['ID', 'DateTime', 'Junction', 'Vehicles']) AS column_name,
           unnest([1, 2, 3, 4]) AS place
    FROM (SELECT DISTINCT file_id FROM train_lines)
),
texts AS (
    SELECT file_id, column_name, fields[place] AS text
    FROM file_columns LEFT JOIN train_fields USING (file_id)
)
SELECT file_id, column_name,
       CASE WHEN count(text) = 0 THEN 'string'
            WHEN count({parse_integer_sql("text", "BIGINT")}) = count(text) THEN 'bigint'
            WHEN bool_and(regexp_full_match(text, '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'double'
            WHEN count({parse_timestamp_sql("text")}) = count(text) THEN 'timestamp'
            ELSE 'string' END AS inferred_type,
       count(text) AS filled
FROM texts
GROUP BY file_id, column_name
"""

QUARANTINE_FEED_LINES = f"""
WITH {FEED_RECORDS},
faults AS (
    SELECT session_id, line_no, 'incomplete' AS reason,
           CASE WHEN id IS NULL THEN 'ID' WHEN date_time IS NULL THEN 'DateTime'
                WHEN junction IS NULL THEN 'Junction' WHEN vehicles IS NULL THEN 'Vehicles'
           END AS bad_field
    FROM feed_records
)
SELECT session_id, line_no, coalesce(reason, 'not_an_object') AS reason, bad_field, line
FROM feed_lines LEFT JOIN faults USING (session_id, line_no)
WHERE trim(line, {WHITE_SPACE}) <> '' AND (faults.reason IS NULL OR bad_field IS NOT NULL)
"""

FEED_SESSION_GATE = f"""
WITH {FEED_RECORDS},
kinds AS (
    SELECT session_id,
           CASE WHEN feed_records.line_no IS NOT NULL THEN 'record'
                WHEN trim(line, {WHITE_SPACE}) = '' THEN 'blank' ELSE 'bad' END AS kind
    FROM feed_lines LEFT JOIN feed_records USING (session_id, line_no)
),
totals AS (
    SELECT session_id, end_state, (epoch_us(ended_at) - epoch_us(opened_at)) / 1e6 AS seconds,
           count(*) FILTER (kind = 'record') AS records,
           count(*) FILTER (kind = 'blank') AS blank_lines,
           count(*) FILTER (kind = 'bad') AS bad_lines
    FROM feed_sessions LEFT JOIN kinds USING (session_id)
    GROUP BY ALL
)
SELECT session_id, records, blank_lines, bad_lines,
       end_state IS NOT DISTINCT FROM 'closed' AND records > 0 AS accepted,
       seconds, CASE WHEN seconds > 0 THEN records / seconds END AS records_per_second
FROM totals
"""

EXPORT_RECORDS_JSON = f"""
SELECT id, strftime(date_time, '%Y-%m-%d %H:%M:%S') AS time_text, junction, vehicles,
       CAST(json_object('ID', id, 'DateTime', time_text, 'Junction', junction, 'Vehicles', vehicles)
            AS VARCHAR) AS line
FROM traffic_counts
WHERE {IS_COMPLETE}
"""
