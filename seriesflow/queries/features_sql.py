"""DuckDB reference implementations of the feature queries."""

from seriesflow.queries.inputs_sql import (
    HAS_TEN_LAGS,
    HOURLY_MEANS,
    JUNCTION_SERIES,
    NETWORK_SERIES,
    TEN_LAGS,
)

_SUBSET = "CASE WHEN pos <= 4 * n // 5 THEN 'train' ELSE 'validation' END AS subset"

_DIFFERENCES = f"""{JUNCTION_SERIES},
differences AS (
    SELECT junction, pos, date_time, vehicles,
           CAST(vehicles AS BIGINT) - lag(vehicles) OVER in_order AS diff_1,
           diff_1 - lag(vehicles) OVER in_order + lag(vehicles, 2) OVER in_order AS diff_2
    FROM junction_series
    WINDOW in_order AS (PARTITION BY junction ORDER BY pos)
)"""

CALENDAR_FEATURES = """
SELECT id, date_time, junction, vehicles,
       CAST(hour(date_time) AS INTEGER) AS hour,
       CAST(dayofweek(date_time) + 1 AS INTEGER) AS dayofweek,
       CAST(month(date_time) AS INTEGER) AS month,
       CAST(year(date_time) AS INTEGER) AS year
FROM traffic_counts
"""

LAG_FEATURES_NETWORK = f"""
SELECT row_number() OVER in_order AS pos, id, date_time, junction, vehicles, {TEN_LAGS}
FROM traffic_counts
WINDOW in_order AS (
    ORDER BY date_time NULLS FIRST, id NULLS FIRST, junction NULLS FIRST, vehicles NULLS FIRST)
QUALIFY date_time IS NOT NULL AND junction IS NOT NULL AND vehicles IS NOT NULL AND {HAS_TEN_LAGS}
"""

LAG_FEATURES_BY_JUNCTION = f"""
SELECT junction, row_number() OVER in_order AS pos, id, date_time, vehicles, {TEN_LAGS}
FROM traffic_counts
WHERE junction IS NOT NULL AND date_time IS NOT NULL
WINDOW in_order AS (PARTITION BY junction ORDER BY date_time, id NULLS FIRST, vehicles NULLS FIRST)
QUALIFY vehicles IS NOT NULL AND {HAS_TEN_LAGS}
"""

CHRONO_SPLIT_NETWORK = f"""
WITH {NETWORK_SERIES}
SELECT pos, id, date_time, junction, vehicles, {_SUBSET} FROM network_series
"""

CHRONO_SPLIT_BY_JUNCTION = f"""
WITH {JUNCTION_SERIES}
SELECT junction, pos, id, date_time, vehicles, {_SUBSET} FROM junction_series
"""

DIFFERENCE_SERIES = f"WITH {_DIFFERENCES} SELECT * FROM differences"

RESTORE_LEVELS = f"""
WITH {_DIFFERENCES}
SELECT junction, pos, diff_2, diff_1, CAST(vehicles AS BIGINT) AS level
FROM differences
WHERE pos > 2
"""

RUNNING_TOTAL_NETWORK = f"""
WITH {NETWORK_SERIES}
SELECT pos, date_time, vehicles, CAST(sum(vehicles) OVER (ORDER BY pos) AS BIGINT) AS running_total
FROM network_series
"""

HOURLY_GRID_FILL = f"""
WITH {HOURLY_MEANS},
grid AS (
    SELECT junction,
           unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM hourly_means
    GROUP BY junction
),
neighbours AS (
    SELECT grid.*, earlier.readings, earlier.vehicles AS low, later.vehicles AS high,
           date_diff('hour', earlier.hour_start, grid.hour_start) AS ahead,
           date_diff('hour', earlier.hour_start, later.hour_start) AS span
    FROM grid
    ASOF JOIN hourly_means AS earlier
        ON grid.junction = earlier.junction AND grid.hour_start >= earlier.hour_start
    ASOF JOIN hourly_means AS later
        ON grid.junction = later.junction AND grid.hour_start <= later.hour_start
)
SELECT junction, hour_start, CASE WHEN span = 0 THEN readings ELSE 0 END AS readings,
       CASE WHEN span = 0 THEN low ELSE low + (high - low) * ahead / span END AS vehicles
FROM neighbours
"""
