"""DuckDB reference SQL for the merge queries."""

from seriesflow.queries.inputs_sql import TEN_LAGS

MERGED_HISTORY = """
winners AS (
    SELECT id, date_time, junction, vehicles FROM count_updates
    WHERE id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id
        ORDER BY received_at DESC, date_time DESC NULLS LAST,
                 junction DESC NULLS LAST, vehicles DESC NULLS LAST)
),
merged AS (
    SELECT id, date_time, junction, vehicles, 'history' AS origin
    FROM traffic_counts ANTI JOIN winners USING (id)
    UNION ALL SELECT *, 'updated' FROM winners SEMI JOIN traffic_counts USING (id)
    UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN traffic_counts USING (id)
)"""

MERGE_COUNT_UPDATES = f"WITH {MERGED_HISTORY} SELECT * FROM merged"

REFRESH_LAG_FEATURES = f"""
WITH {MERGED_HISTORY},
both_states AS (
    SELECT junction, date_time, id, vehicles, -1 AS weight FROM traffic_counts
    UNION ALL SELECT junction, date_time, id, vehicles, 1 FROM merged
),
lag_rows AS (
    SELECT *, {TEN_LAGS}
    FROM both_states
    WHERE junction IS NOT NULL AND date_time IS NOT NULL AND vehicles IS NOT NULL
    WINDOW in_order AS (PARTITION BY weight, junction ORDER BY date_time, id NULLS FIRST, vehicles)
    QUALIFY lag_10 IS NOT NULL
)
SELECT * EXCLUDE (weight), CAST(sum(weight) AS BIGINT) AS delta
FROM lag_rows
GROUP BY ALL
HAVING sum(weight) <> 0
"""

SUBTRACT_KNOWN_RECORDS = """
SELECT id, date_time, junction, vehicles FROM count_updates
EXCEPT
SELECT id, date_time, junction, vehicles FROM traffic_counts
"""

MERGE_LATEST_FORECASTS = """
SELECT junction, date_time, arg_max(forecast, issued_at) AS forecast,
       max(issued_at) AS issued_at, count(DISTINCT issued_at) AS versions
FROM issued_forecasts
WHERE isfinite(forecast)
GROUP BY junction, date_time
"""
