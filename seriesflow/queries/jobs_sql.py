"""DuckDB reference implementations of the replay jobs."""

from seriesflow.queries.inputs_sql import IS_COMPLETE, TRAIN_RECORDS

_BATCHED = f"""{TRAIN_RECORDS},
batched AS (
    SELECT *, row_number() OVER (ORDER BY date_time, id, junction, vehicles) AS pos,
           (pos - 1) // 1000 AS batch_id
    FROM train_records
    WHERE {IS_COMPLETE}
)"""

REPLAY_CSV_BATCHES = f"""
WITH {_BATCHED}
SELECT pos, batch_id, 5 * batch_id AS due_seconds, id, date_time, junction, vehicles,
       CAST(json_object('ID', id, 'DateTime', strftime(date_time, '%Y-%m-%d %H:%M:%S'),
                        'Junction', junction, 'Vehicles', vehicles) AS VARCHAR) AS line
FROM batched
"""

REPLAY_INGEST_ROUND_TRIP = f"""
WITH {_BATCHED}
SELECT batch_id, count(*) AS records, count(DISTINCT id) AS ids,
       count(DISTINCT junction) AS junctions, min(date_time) AS first_time,
       max(date_time) AS last_time, CAST(sum(vehicles) AS BIGINT) AS vehicles
FROM batched
GROUP BY batch_id
"""
