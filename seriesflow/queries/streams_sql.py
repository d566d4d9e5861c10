"""DuckDB reference SQL for the streaming results after the entire feed has been processed."""

from seriesflow.queries.inputs_sql import FEED_RECORDS, TEN_LAGS

STREAM_LAND_RECORDS = f"WITH {FEED_RECORDS} SELECT * FROM feed_records"

STREAM_RUNNING_SUMMARY = f"""
WITH {FEED_RECORDS}
SELECT session_id, count(*) AS records, min(date_time) AS first_time, max(date_time) AS last_time,
       count(DISTINCT junction) AS junctions, min(vehicles) AS min_vehicles,
       avg(vehicles) AS mean_vehicles, max(vehicles) AS max_vehicles
FROM feed_records
GROUP BY session_id
"""

STREAM_INGEST_PROGRESS = f"""
WITH {FEED_RECORDS}
SELECT session_id, row_number() OVER (PARTITION BY session_id ORDER BY line_no) AS records, line_no,
       (epoch_us(received_at) - epoch_us(opened_at)) / 1e6 AS seconds,
       CASE WHEN seconds > 0 THEN records / seconds ELSE 0 END AS records_per_second
FROM feed_records JOIN feed_sessions USING (session_id)
QUALIFY records % 100 = 0
"""

STREAM_OUT_OF_ORDER = f"""
WITH {FEED_RECORDS},
delays AS (
    SELECT session_id, date_diff('second', date_time, max(date_time) OVER so_far) AS delay
    FROM complete_feed
    WINDOW so_far AS (PARTITION BY session_id ORDER BY line_no)
)
SELECT session_id, count(*) AS records, count(*) FILTER (delay > 0) AS late_records,
       max(delay) AS max_delay_seconds
FROM delays
GROUP BY session_id
"""

STREAM_DROP_RESENDS = f"""
WITH {FEED_RECORDS}
SELECT id, date_time, junction, vehicles, session_id, count(*) OVER (PARTITION BY id) AS copies
FROM complete_feed
QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at, session_id, line_no) = 1
"""

STREAM_HOURLY_TOTALS = f"""
WITH {FEED_RECORDS}
SELECT junction, date_trunc('hour', date_time) AS hour_start, count(*) AS readings,
       CAST(sum(vehicles) AS BIGINT) AS vehicles
FROM (SELECT DISTINCT id, date_time, junction, vehicles FROM complete_feed)
GROUP BY ALL
"""

STREAM_LAG_FEATURES = f"""
WITH {FEED_RECORDS}
SELECT session_id, line_no, junction, date_time, vehicles, {TEN_LAGS}
FROM complete_feed
WINDOW in_order AS (PARTITION BY junction ORDER BY date_time, id, vehicles, session_id, line_no)
QUALIFY lag_10 IS NOT NULL
"""

STREAM_FORECAST_ERRORS = f"""
WITH {FEED_RECORDS},
newest AS (
    SELECT junction, date_trunc('hour', date_time) AS hour_start, forecast
    FROM issued_forecasts
    WHERE isfinite(forecast)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY junction, hour_start ORDER BY issued_at DESC, date_time DESC)
)
SELECT junction, count(*) AS records, count(forecast) AS matched,
       avg(forecast - vehicles) AS bias, avg(abs(forecast - vehicles)) AS mae
FROM (SELECT *, date_trunc('hour', date_time) AS hour_start FROM complete_feed)
LEFT JOIN newest USING (junction, hour_start)
GROUP BY junction
"""
