-- Declared runs whose scope cannot be committed, with the first failing reason.
SELECT run_id, analyzer_id, CASE
    WHEN max_action_id < 0 THEN 'no snapshot bound'
    WHEN coalesce(len(timespans), 0) = 0 AND coalesce(len(upload_ids), 0) = 0 THEN 'no scope'
    WHEN coalesce(len(timespans), 0) > 0 AND coalesce(len(upload_ids), 0) > 0 THEN 'both scopes'
    ELSE 'bad span' END AS reason
FROM run_scopes
WHERE max_action_id < 0
   OR (coalesce(len(timespans), 0) > 0) = (coalesce(len(upload_ids), 0) > 0)
   OR len(list_filter(coalesce(timespans, []), lambda s: s.start IS NULL OR s.stop IS NULL OR s.start > s.stop)) > 0
