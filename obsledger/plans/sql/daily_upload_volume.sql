-- Admitted, retracted, pending and incomplete uploads per format and UTC day of data.
WITH m AS (SELECT upload_ids[1] AS upload_id, action_id, action FROM actions
           WHERE action IN ('upload', 'marked_valid', 'marked_invalid') AND upload_ids[1] IS NOT NULL),
st AS (SELECT upload_id, arg_max(action, action_id) = 'marked_invalid' AS retracted FROM m GROUP BY 1
       HAVING count(*) FILTER (WHERE action = 'upload') > 0)
SELECT u.format, CAST(u.start_time AS DATE) AS day, count(*) AS n_total,
       count(st.upload_id) AS n_admitted,
       count(*) FILTER (WHERE st.retracted) AS n_retracted,
       count(*) FILTER (WHERE coalesce(u.complete, false) AND u.stop_time IS NOT NULL AND st.upload_id IS NULL) AS n_pending,
       count(*) FILTER (WHERE NOT coalesce(u.complete, false)) AS n_incomplete
FROM uploads u LEFT JOIN st USING (upload_id)
WHERE u.format IS NOT NULL AND u.start_time IS NOT NULL
GROUP BY 1, 2
