"""DuckDB reference implementation of the autocorrelation query."""

from seriesflow.queries.inputs_sql import JUNCTION_SERIES

AUTOCORRELATION_BY_JUNCTION = f"""
WITH {JUNCTION_SERIES},
differenced AS (
    SELECT junction, 0 AS d, pos, CAST(vehicles AS BIGINT) AS z FROM junction_series
    UNION ALL
    SELECT junction, 1, pos,
           CAST(vehicles AS BIGINT) - lag(vehicles) OVER (PARTITION BY junction ORDER BY pos)
    FROM junction_series
),
centred AS (
    SELECT junction, d, pos, z - avg(z) OVER (PARTITION BY junction, d) AS x
    FROM differenced
    WHERE z IS NOT NULL
),
spreads AS (SELECT junction, d, sum(x * x) AS squares FROM centred GROUP BY ALL),
products AS (
    SELECT now.junction, now.d, now.lag, sum(now.x * earlier.x) AS total
    FROM (SELECT *, CAST(unnest(range(1, 25)) AS INTEGER) AS lag FROM centred) AS now
    JOIN centred AS earlier
        ON now.junction = earlier.junction AND now.d = earlier.d AND now.pos - now.lag = earlier.pos
    GROUP BY ALL
)
SELECT junction, d, lag, total / nullif(squares, 0) AS acf
FROM products JOIN spreads USING (junction, d)
"""
