-- Admitting action, newest change and current validity of every admitted upload.
WITH m AS (
    SELECT upload_ids[1] AS upload_id, action_id, action FROM actions
    WHERE action IN ('upload', 'marked_valid', 'marked_invalid') AND upload_ids[1] IS NOT NULL
)
SELECT upload_id, min(action_id) FILTER (WHERE action = 'upload') AS admit_action_id,
       max(action_id) AS last_action_id, arg_max(action, action_id) <> 'marked_invalid' AS valid
FROM m GROUP BY upload_id HAVING count(*) FILTER (WHERE action = 'upload') > 0
