"""DuckDB reference implementations of the queries on issued forecasts."""

from seriesflow.queries.inputs_sql import HOURLY_MEANS, TEST_RECORDS, USABLE_COUNTS

_NEWEST_RUN = """
newest_run AS (
    SELECT DISTINCT * FROM issued_forecasts
    QUALIFY issued_at = max(issued_at) OVER (PARTITION BY junction)
)"""

FORECAST_ERRORS = f"""{HOURLY_MEANS},
errors AS (
    SELECT issued_at, junction, vehicles AS actual, forecast - vehicles AS miss,
           CAST(ceil((epoch_us(date_time) - epoch_us(issued_at)) / 3.6e9) AS BIGINT) AS lead_hours
    FROM (SELECT DISTINCT *, date_trunc('hour', date_time) AS hour_start
          FROM issued_forecasts WHERE isfinite(forecast))
    LEFT JOIN hourly_means USING (junction, hour_start)
)"""

ACTUAL_AND_FORECAST_SERIES = f"""
WITH {USABLE_COUNTS}, {_NEWEST_RUN}
SELECT junction, date_time, 'actual' AS kind, CAST(vehicles AS DOUBLE) AS value FROM usable_counts
UNION ALL
SELECT junction, date_time, 'forecast', forecast FROM newest_run WHERE isfinite(forecast)
"""

SUBMISSION_BY_POSITION = f"""
WITH {TEST_RECORDS}, {_NEWEST_RUN},
requests AS (
    SELECT junction, id, row_number() OVER (PARTITION BY junction ORDER BY file_id, line_no) AS pos
    FROM test_records
    WHERE id IS NOT NULL AND date_time IS NOT NULL AND junction IS NOT NULL
),
predictions AS (
    SELECT junction, forecast, row_number() OVER (PARTITION BY junction ORDER BY date_time) AS pos
    FROM newest_run
)
SELECT junction, pos, id, forecast AS vehicles FROM requests JOIN predictions USING (junction, pos)
"""

ISSUED_FORECAST_MAE = f"""
WITH {FORECAST_ERRORS}
SELECT issued_at, junction, count(*) AS forecasts, count(miss) AS matched, avg(abs(miss)) AS mae
FROM errors
GROUP BY issued_at, junction
"""

FORECAST_ERROR_BY_HORIZON = f"""
WITH {FORECAST_ERRORS}
SELECT lead_hours, count(*) AS pairs, avg(miss) AS bias, avg(abs(miss)) AS mae,
       sqrt(avg(miss * miss)) AS rmse
FROM errors
WHERE actual IS NOT NULL
GROUP BY lead_hours
"""

WORST_FORECAST_JUNCTIONS = f"""
WITH {FORECAST_ERRORS},
by_junction AS (
    SELECT junction, count(*) AS pairs, avg(abs(miss)) AS mae, avg(actual) AS mean_actual
    FROM errors
    WHERE actual IS NOT NULL
    GROUP BY junction
)
SELECT CAST(row_number() OVER (ORDER BY round(mae, 6) DESC, junction) AS INTEGER) AS place, *
FROM by_junction
QUALIFY place <= 20
"""
