-- Union per analyzer of logged run spans and declared spans of finished, uncommitted runs.
WITH spans AS (
    SELECT analyzer_id, sp.start AS start, sp.stop AS stop
    FROM (SELECT analyzer_id, unnest(timespans) AS sp FROM actions WHERE action = 'analyze')
    UNION ALL
    SELECT analyzer_id, sp.start, sp.stop FROM (SELECT analyzer_id, unnest(timespans) AS sp FROM run_scopes)
),
flagged AS (
    SELECT *, CASE WHEN max(stop) OVER (PARTITION BY analyzer_id ORDER BY start, stop
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)  >= start
                   THEN 0 ELSE 1 END AS new_group
    FROM spans WHERE start IS NOT NULL AND stop IS NOT NULL AND start <= stop
),
grouped AS (
    SELECT *, sum(new_group) OVER (PARTITION BY analyzer_id ORDER BY start, stop, new_group DESC
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g
    FROM flagged
)

SELECT analyzer_id, min(start) AS start, max(stop) AS stop FROM grouped GROUP BY analyzer_id, g
