-- Current observations still derived directly from uploads whose newest action retracts them.
WITH m AS (SELECT upload_ids[1] AS upload_id, action_id, action FROM actions
           WHERE action IN ('upload', 'marked_valid', 'marked_invalid') AND upload_ids[1] IS NOT NULL),
st AS (SELECT upload_id FROM m GROUP BY 1
       HAVING count(*) FILTER (WHERE action = 'upload') > 0 AND arg_max(action, action_id) = 'marked_invalid'),
adm AS (SELECT upload_ids[1] AS upload_id, action_id AS aid FROM actions WHERE action = 'upload')
SELECT DISTINCT a.upload_id, o.obs_id, o.analyzer_id
FROM adm a JOIN st USING (upload_id)
JOIN observations o ON list_contains(o.sources.upl, a.aid)
WHERE len(o.action_ids) > 0 AND o.action_ids[1].valid
