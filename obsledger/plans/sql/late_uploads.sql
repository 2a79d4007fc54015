-- Upload actions whose span an earlier run of a time-scoped reader had already covered.
WITH u AS (SELECT upload_ids[1] AS upload_id, action_id AS uid, output_formats[1] AS format,
                  timespans[1].start AS us, timespans[1].stop AS ue FROM actions WHERE action = 'upload'),
readers AS (SELECT analyzer_id, unnest(input_formats) AS format FROM analyzers WHERE NOT coalesce(direct, false)),
runs AS (SELECT analyzer_id, action_id AS rid, unnest(timespans) AS sp FROM actions WHERE action = 'analyze')
SELECT u.upload_id, r.analyzer_id, count(DISTINCT runs.rid) AS n_runs, max(runs.rid) AS last_run_id
FROM u JOIN readers r USING (format)
JOIN runs ON runs.analyzer_id = r.analyzer_id AND runs.rid < u.uid
 AND runs.sp.start <= runs.sp.stop AND u.us <= u.ue
 AND runs.sp.start <= u.ue AND u.us <= runs.sp.stop
GROUP BY 1, 2
