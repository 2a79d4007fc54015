-- Admitted uploads of a run's formats that touch its spans but lie wholly inside none.
WITH admitted AS (SELECT DISTINCT unnest(upload_ids) AS upload_id FROM actions WHERE action = 'upload'),
ups AS (SELECT upload_id, format, start_time AS us, stop_time AS ue FROM uploads
        WHERE upload_id IN (SELECT upload_id FROM admitted) AND start_time IS NOT NULL AND stop_time IS NOT NULL
          AND start_time <= stop_time),
run_spans AS (
    SELECT r.run_id, f.format, r.sp.start AS s, r.sp.stop AS e
    FROM (SELECT run_id, analyzer_id, unnest(timespans) AS sp FROM run_scopes) r
    JOIN (SELECT DISTINCT analyzer_id, unnest(input_formats) AS format FROM analyzers) f USING (analyzer_id)
    WHERE r.sp.start <= r.sp.stop
)
SELECT rs.run_id, u.upload_id, count(*) AS n_spans
FROM ups u JOIN run_spans rs ON u.format = rs.format AND u.us <= rs.e AND rs.s <= u.ue
GROUP BY 1, 2
HAVING NOT bool_or(rs.s <= u.us AND u.ue <= rs.e)
