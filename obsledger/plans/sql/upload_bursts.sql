-- Bursts of admitted uploads per format: ranges at most six hours apart, transitively.
WITH admitted AS (SELECT DISTINCT unnest(upload_ids) AS upload_id FROM actions WHERE action = 'upload'),
spans AS (SELECT format, start_time AS start, stop_time AS stop FROM uploads
          WHERE upload_id IN (SELECT upload_id FROM admitted) AND format IS NOT NULL),
flagged AS (
    SELECT *, CASE WHEN max(stop) OVER (PARTITION BY format ORDER BY start, stop
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)  + INTERVAL 6 HOUR >= start
                   THEN 0 ELSE 1 END AS new_group
    FROM spans WHERE start IS NOT NULL AND stop IS NOT NULL AND start <= stop
),
grouped AS (
    SELECT *, sum(new_group) OVER (PARTITION BY format ORDER BY start, stop, new_group DESC
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g
    FROM flagged
)

SELECT format, min(start) AS start, max(stop) AS stop, count(*) AS n_uploads FROM grouped GROUP BY format, g
