-- Admitted, valid uploads grouped by the file holding them.
WITH m AS (SELECT upload_ids[1] AS upload_id, action_id, action FROM actions
           WHERE action IN ('upload', 'marked_valid', 'marked_invalid') AND upload_ids[1] IS NOT NULL),
st AS (SELECT upload_id FROM m GROUP BY 1
       HAVING count(*) FILTER (WHERE action = 'upload') > 0 AND arg_max(action, action_id) <> 'marked_invalid')
SELECT path, count(*) AS n_uploads, list_sort(list_distinct(list(upload_id))) AS upload_ids,
       bool_or(seq_key IS NOT NULL) AS is_container, min(start_time) AS first_start, max(stop_time) AS last_stop
FROM uploads WHERE upload_id IN (SELECT upload_id FROM st) GROUP BY path
