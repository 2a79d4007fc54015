-- Admitted, valid (as of the run's bound), complete uploads of a run's formats inside one of its spans.
WITH runs AS (SELECT * FROM run_scopes WHERE coalesce(len(timespans), 0) > 0),
marks AS (SELECT upload_ids[1] AS upload_id, action_id, action FROM actions
          WHERE action IN ('upload', 'marked_valid', 'marked_invalid') AND upload_ids[1] IS NOT NULL),
cands AS (
    SELECT DISTINCT r.run_id, r.max_action_id AS b, u.upload_id, u.format
    FROM (SELECT run_id, analyzer_id, max_action_id, unnest(timespans) AS sp FROM runs) r
    JOIN (SELECT DISTINCT analyzer_id, unnest(input_formats) AS format FROM analyzers) f USING (analyzer_id)
    JOIN uploads u ON u.format = f.format AND coalesce(u.complete, false)
     AND u.start_time >= r.sp.start AND u.stop_time <= r.sp.stop AND u.start_time <= u.stop_time
),
st AS (
    SELECT c.run_id, c.upload_id, c.format,
           min(m.action_id) FILTER (WHERE m.action = 'upload') AS admit_action_id,
           arg_max(m.action, m.action_id) AS last_action
    FROM cands c JOIN marks m ON m.upload_id = c.upload_id AND (c.b < 0 OR m.action_id <= c.b)
    GROUP BY 1, 2, 3
)
SELECT run_id, upload_id, format, admit_action_id FROM st
WHERE admit_action_id IS NOT NULL AND last_action <> 'marked_invalid'
