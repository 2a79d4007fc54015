-- Upload bursts (gap one hour) of a run's input formats that touch its declared spans.
WITH admitted AS (SELECT DISTINCT unnest(upload_ids) AS upload_id FROM actions WHERE action = 'upload'),
spans AS (SELECT format, start_time AS start, stop_time AS stop FROM uploads
          WHERE upload_id IN (SELECT upload_id FROM admitted) AND format IS NOT NULL),
flagged AS (
    SELECT *, CASE WHEN max(stop) OVER (PARTITION BY format ORDER BY start, stop
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)  + INTERVAL 1 HOUR >= start
                   THEN 0 ELSE 1 END AS new_group
    FROM spans WHERE start IS NOT NULL AND stop IS NOT NULL AND start <= stop
),
grouped AS (
    SELECT *, sum(new_group) OVER (PARTITION BY format ORDER BY start, stop, new_group DESC
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g
    FROM flagged
)
,
bursts AS (SELECT format, min(start) AS start, max(stop) AS stop FROM grouped GROUP BY format, g),
run_spans AS (
    SELECT r.run_id, f.format, r.sp.start AS s, r.sp.stop AS e
    FROM (SELECT run_id, analyzer_id, unnest(timespans) AS sp FROM run_scopes) r
    JOIN (SELECT analyzer_id, unnest(input_formats) AS format FROM analyzers) f USING (analyzer_id)
    WHERE r.sp.start <= r.sp.stop
)
SELECT DISTINCT rs.run_id, b.format, b.start, b.stop
FROM bursts b JOIN run_spans rs ON b.format = rs.format AND b.start <= rs.e AND rs.s <= b.stop
