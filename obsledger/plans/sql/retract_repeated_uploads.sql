-- Requests to mark valid uploads invalid that repeat the bytes of one admitted before them.
WITH marks AS (
    SELECT upload_ids[1] AS upload_id, action_id, action FROM actions WHERE action IN ('upload', 'marked_valid', 'marked_invalid')
), live AS (
    SELECT upload_id, min(action_id) FILTER (WHERE action = 'upload') AS admitted FROM marks GROUP BY 1
    HAVING bool_or(action = 'upload') AND arg_max(action, action_id) <> 'marked_invalid'
), ranked AS (
    SELECT upload_id, first_value(upload_id) OVER (PARTITION BY path, seq_key, format ORDER BY admitted, upload_id) AS kept_upload_id
    FROM uploads JOIN live USING (upload_id) WHERE complete AND format IS NOT NULL
)
SELECT upload_id, kept_upload_id, false AS valid,
       (SELECT coalesce(max(request_id), -1) FROM validity_requests) + row_number() OVER (ORDER BY upload_id) AS request_id
FROM ranked WHERE upload_id <> kept_upload_id
