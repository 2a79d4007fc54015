-- Listed uploads of upload-scoped runs passing the admission, validity, completeness and format guards.
WITH runs AS (SELECT * FROM run_scopes WHERE coalesce(len(upload_ids), 0) > 0),
marks AS (SELECT upload_ids[1] AS upload_id, action_id, action FROM actions
          WHERE action IN ('upload', 'marked_valid', 'marked_invalid') AND upload_ids[1] IS NOT NULL),
cands AS (
    SELECT DISTINCT r.run_id, r.max_action_id AS b, u.upload_id, u.format
    FROM (SELECT run_id, analyzer_id, max_action_id, unnest(upload_ids) AS upload_id FROM runs) r
    JOIN uploads u USING (upload_id)
    JOIN (SELECT DISTINCT analyzer_id, unnest(input_formats) AS format FROM analyzers) f
      ON f.analyzer_id = r.analyzer_id AND f.format = u.format
    WHERE coalesce(u.complete, false)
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
