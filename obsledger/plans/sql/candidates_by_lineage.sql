-- Stored rows of an upload-scoped run's analyzer derived from any of its listed uploads.
WITH listed AS (SELECT run_id, analyzer_id, unnest(upload_ids) AS upload_id FROM run_scopes
                WHERE coalesce(len(upload_ids), 0) > 0),
adm AS (SELECT u AS upload_id, min(action_id) AS aid
        FROM (SELECT unnest(upload_ids) AS u, action_id FROM actions WHERE action = 'upload') GROUP BY 1),
ids AS (SELECT l.run_id, l.analyzer_id, a.aid FROM listed l JOIN adm a USING (upload_id))
SELECT DISTINCT i.run_id, o.obs_id, o.action_ids[1].valid AS valid
FROM ids i JOIN observations o ON o.analyzer_id = i.analyzer_id AND list_contains(o.sources.upl, i.aid)
