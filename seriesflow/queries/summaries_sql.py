"""DuckDB reference SQL for the exact summary queries."""

from seriesflow.queries.inputs_sql import HOURLY_MEANS, JUNCTION_SERIES, USABLE_COUNTS

SERIES_SUMMARY = """
SELECT count(*) AS records, min(date_time) AS first_time, max(date_time) AS last_time,
       count(DISTINCT junction) AS junctions, min(vehicles) AS min_vehicles,
       avg(vehicles) AS mean_vehicles, max(vehicles) AS max_vehicles
FROM traffic_counts
"""

JUNCTION_SUMMARY = f"""
WITH {JUNCTION_SERIES}
SELECT junction, count(*) AS records, min(date_time) AS first_time, max(date_time) AS last_time,
       min(vehicles) AS min_vehicles, avg(vehicles) AS mean_vehicles, max(vehicles) AS max_vehicles,
       arg_max(vehicles, pos) AS last_vehicles
FROM junction_series
GROUP BY junction
"""

RECORD_QUALITY_REPORT = """
WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY junction, id, date_time, vehicles) AS copy,
           dense_rank() OVER (PARTITION BY junction, id ORDER BY date_time, vehicles) AS variant
    FROM traffic_counts
)
SELECT junction, count(*) AS records, count(*) - count(id) AS null_ids,
       count(*) - count(date_time) AS null_times, count(*) - count(vehicles) AS null_counts,
       count(*) FILTER (vehicles < 0) AS negative_counts, count(*) FILTER (copy > 1) AS repeats,
       count(DISTINCT id) FILTER (variant > 1) AS conflicting_ids
FROM marked
GROUP BY junction
"""

REPORTING_GAPS = f"""
WITH {HOURLY_MEANS}
SELECT junction, hour_start + INTERVAL 1 HOUR AS first_missing,
       lead(hour_start) OVER in_time - INTERVAL 1 HOUR AS last_missing,
       date_diff('hour', hour_start, last_missing) AS hours
FROM hourly_means
WINDOW in_time AS (PARTITION BY junction ORDER BY hour_start)
QUALIFY hours > 0
"""

WEEKLY_PROFILE = f"""
WITH {USABLE_COUNTS}
SELECT junction, CAST(dayofweek(date_time) + 1 AS INTEGER) AS dayofweek,
       CAST(hour(date_time) AS INTEGER) AS hour, count(*) AS readings,
       avg(vehicles) AS mean_vehicles, max(vehicles) AS max_vehicles,
       avg(vehicles) / nullif(max(junction_mean), 0) AS ratio
FROM (SELECT *, avg(vehicles) OVER (PARTITION BY junction) AS junction_mean FROM usable_counts)
GROUP BY ALL
"""
