"""Common table expressions shared by the DuckDB reference queries."""

TIMESTAMP_PATTERN = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)
WHITE_SPACE = "' ' || chr(9) || chr(13) || chr(10)"
IS_COMPLETE = "id IS NOT NULL AND date_time IS NOT NULL AND junction IS NOT NULL AND vehicles IS NOT NULL"

# Ten lags of the vehicle count. The query must define a window named in_order.
TEN_LAGS = ", ".join(
    f"lag(vehicles, {k}) OVER in_order AS lag_{k}" for k in range(1, 11)
)
HAS_TEN_LAGS = " AND ".join(f"lag_{k} IS NOT NULL" for k in range(1, 11))


def parse_integer_sql(expr: str, sql_type: str) -> str:
    """Build SQL that parses an optionally signed integer, yielding NULL if invalid."""
    matches_format = f"regexp_full_match({expr}, '[+-]?[0-9]+')"
    return f"CASE WHEN {matches_format} THEN TRY_CAST({expr} AS {sql_type}) END"


def parse_timestamp_sql(expr: str) -> str:
    """Build SQL that parses a ``yyyy-MM-dd HH:mm:ss`` timestamp, yielding NULL if invalid."""
    matches_format = (
        f"regexp_full_match({expr}, '{TIMESTAMP_PATTERN}') AND {expr} NOT LIKE '0000%'"
    )
    return f"CASE WHEN {matches_format} THEN TRY_CAST({expr} AS TIMESTAMP) END"


def _csv_fields_sql(table: str, num_fields: int) -> str:
    return f"""
    SELECT file_id, line_no,
           [nullif(trim(text, {WHITE_SPACE}), '') FOR text IN string_split(line, ',')] AS fields
    FROM {table}
    WHERE line_no > 1 AND len(string_split(line, ',')) = {num_fields}"""


def _last_json_value_sql(key: str) -> str:
    return f"json_values[-list_position(list_reverse(names), '{key}')]"


def _json_string_sql(key: str) -> str:
    value = _last_json_value_sql(key)
    return f"CASE WHEN json_type({value}) = 'VARCHAR' THEN json_extract_string({value}, '$') END"


USABLE_COUNTS = """
usable_counts AS (
    SELECT * FROM traffic_counts
    WHERE junction IS NOT NULL AND date_time IS NOT NULL AND vehicles IS NOT NULL
)"""

JUNCTION_SERIES = f"""{USABLE_COUNTS},
junction_series AS (
    SELECT *, count(*) OVER (PARTITION BY junction) AS n,
           row_number() OVER (
               PARTITION BY junction ORDER BY date_time, id NULLS FIRST, vehicles) AS pos
    FROM usable_counts
)"""

NETWORK_SERIES = """
network_series AS (
    SELECT *, count(*) OVER () AS n,
           row_number() OVER (
               ORDER BY date_time, id NULLS FIRST, junction NULLS FIRST, vehicles) AS pos
    FROM traffic_counts
    WHERE date_time IS NOT NULL AND vehicles IS NOT NULL
)"""

HOURLY_MEANS = f"""{USABLE_COUNTS},
hourly_means AS (
    SELECT junction, date_trunc('hour', date_time) AS hour_start,
           count(*) AS readings, avg(vehicles) AS vehicles
    FROM usable_counts
    GROUP BY ALL
)"""

TRAIN_RECORDS = f"""
train_fields AS ({_csv_fields_sql("train_lines", 4)}
),
train_records AS (
    SELECT file_id, line_no, fields[1] AS id,
           {parse_timestamp_sql("fields[2]")} AS date_time,
           {parse_integer_sql("fields[3]", "BIGINT")} AS junction,
           {parse_integer_sql("fields[4]", "INTEGER")} AS vehicles
    FROM train_fields
)"""

TEST_RECORDS = f"""
test_records AS (
    SELECT file_id, line_no, fields[1] AS id,
           {parse_timestamp_sql("fields[2]")} AS date_time,
           {parse_integer_sql("fields[3]", "BIGINT")} AS junction
    FROM ({_csv_fields_sql("test_lines", 3)})
)"""

# DuckDB's JSON parser accepts trailing commas, NaN and Infinity, so filter those lines out first.
FEED_RECORDS = rf"""
feed_objects AS MATERIALIZED (
    SELECT * FROM feed_lines
    WHERE json_valid(line) AND ltrim(line, {WHITE_SPACE}) LIKE '{{%'
      AND NOT regexp_matches(
          regexp_replace(line, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[}}\]]|nan|inf')
),
feed_texts AS (
    SELECT session_id, line_no, received_at,
           {_json_string_sql("ID")} AS id,
           {_json_string_sql("DateTime")} AS time_text,
           CAST({_last_json_value_sql("Junction")} AS VARCHAR) AS junction_text,
           CAST({_last_json_value_sql("Vehicles")} AS VARCHAR) AS vehicles_text
    FROM (
        SELECT *, json_keys(line) AS names, json_extract(line, '$.*') AS json_values
        FROM feed_objects)
),
feed_records AS (
    SELECT session_id, line_no, received_at, id,
           {parse_timestamp_sql("time_text")} AS date_time,
           {parse_integer_sql("junction_text", "BIGINT")} AS junction,
           {parse_integer_sql("vehicles_text", "INTEGER")} AS vehicles
    FROM feed_texts
),
complete_feed AS (SELECT * FROM feed_records WHERE {IS_COMPLETE})"""
