-- Uploads whose newest input action no current-code run of an upload-scoped analyzer has seen.
WITH an AS (SELECT * FROM analyzers WHERE coalesce(direct, false) AND coalesce(len(input_types), 0) = 0),
inputs AS (
    SELECT an.analyzer_id, a.upload_ids[1] AS upload_id, max(a.action_id) AS last_action_id
    FROM an JOIN actions a ON len(list_intersect(coalesce(a.output_formats, []), coalesce(an.input_formats, []))) > 0
    WHERE a.upload_ids[1] IS NOT NULL GROUP BY 1, 2
),
runs_all AS (
    SELECT a.analyzer_id, a.action_id, a.max_action_id, a.upload_ids,
           (a.code_url IS NOT DISTINCT FROM an.code_url AND a.code_version IS NOT DISTINCT FROM an.code_version) AS same
    FROM actions a JOIN an USING (analyzer_id) WHERE a.action = 'analyze'
),
cut AS (SELECT analyzer_id, max(action_id) AS c FROM runs_all WHERE NOT same GROUP BY 1),
runs AS (SELECT r.analyzer_id, r.max_action_id, unnest(r.upload_ids) AS upload_id
         FROM runs_all r LEFT JOIN cut USING (analyzer_id) WHERE r.same AND (cut.c IS NULL OR r.action_id > cut.c))
SELECT i.analyzer_id, i.upload_id, i.last_action_id FROM inputs i
WHERE NOT EXISTS (SELECT 1 FROM runs r WHERE r.analyzer_id = i.analyzer_id AND r.upload_id = i.upload_id
                                        AND r.max_action_id >= i.last_action_id)
