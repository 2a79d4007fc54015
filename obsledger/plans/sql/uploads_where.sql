-- Uploads of format ecn-probe-ndjson and campaign cmp-001 that are complete, admitted and valid.
WITH m AS (SELECT upload_ids[1] AS upload_id, action_id, action FROM actions
           WHERE action IN ('upload', 'marked_valid', 'marked_invalid') AND upload_ids[1] IS NOT NULL),
st AS (SELECT upload_id FROM m GROUP BY 1
       HAVING count(*) FILTER (WHERE action = 'upload') > 0 AND arg_max(action, action_id) <> 'marked_invalid')
SELECT upload_id, path, seq_key, start_time, stop_time FROM uploads
WHERE format = 'ecn-probe-ndjson' AND json_valid(extra)
  AND json_extract_string(extra::JSON, '$.campaign') = 'cmp-001'
  AND coalesce(complete, false) AND upload_id IN (SELECT upload_id FROM st)
