-- Every declared run span with start down to the hour and stop up to the next hour unless on it.
WITH s AS (SELECT run_id, unnest(generate_series(0, len(timespans) - 1)) AS pos, unnest(timespans) AS sp
           FROM run_scopes WHERE timespans IS NOT NULL AND len(timespans) > 0)
SELECT run_id, pos::INT AS pos, sp.start AS start, sp.stop AS stop,
       date_trunc('hour', sp.start) AS aligned_start,
       CASE WHEN sp.stop = date_trunc('hour', sp.stop) THEN sp.stop
            ELSE date_trunc('hour', sp.stop) + INTERVAL 1 HOUR END AS aligned_stop
FROM s
