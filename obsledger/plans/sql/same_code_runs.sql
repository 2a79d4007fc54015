-- Current-code runs newer than every run of the analyzer with other code.
WITH runs_all AS (
    SELECT a.analyzer_id, a.action_id, a.max_action_id, a.timespans, a.upload_ids,
           (a.code_url IS NOT DISTINCT FROM an.code_url AND a.code_version IS NOT DISTINCT FROM an.code_version) AS same
    FROM actions a JOIN analyzers an USING (analyzer_id) WHERE a.action = 'analyze'
),
cut AS (SELECT analyzer_id, max(action_id) AS c FROM runs_all WHERE NOT same GROUP BY 1)
SELECT r.analyzer_id, r.action_id, r.max_action_id,
       coalesce(len(r.timespans), 0)::BIGINT AS n_spans, coalesce(len(r.upload_ids), 0)::BIGINT AS n_uploads
FROM runs_all r LEFT JOIN cut USING (analyzer_id)
WHERE r.same AND (cut.c IS NULL OR r.action_id > cut.c)
