-- Each acceptable run's admitted uploads, valid as of its bound, in scope, with their payload bytes.
WITH runs AS (SELECT * FROM run_scopes WHERE max_action_id >= 0
              AND ((coalesce(len(timespans), 0) > 0) <> (coalesce(len(upload_ids), 0) > 0))),
fmts AS (SELECT DISTINCT analyzer_id, unnest(input_formats) AS format FROM analyzers),
by_time AS (
    SELECT DISTINCT r.run_id, r.max_action_id AS b, u.upload_id
    FROM (SELECT run_id, analyzer_id, max_action_id, unnest(timespans) AS sp FROM runs) r
    JOIN fmts f USING (analyzer_id)
    JOIN (SELECT * FROM uploads WHERE complete) u ON u.format = f.format AND u.start_time >= r.sp.start AND u.stop_time <= r.sp.stop
     AND u.start_time <= u.stop_time
),
by_id AS (
    SELECT DISTINCT r.run_id, r.max_action_id AS b, u.upload_id
    FROM (SELECT run_id, analyzer_id, max_action_id, unnest(upload_ids) AS upload_id FROM runs) r
    JOIN (SELECT * FROM uploads WHERE complete) u USING (upload_id) JOIN fmts f ON f.analyzer_id = r.analyzer_id AND f.format = u.format
),
cands AS (SELECT * FROM by_time UNION SELECT * FROM by_id),
marks AS (SELECT upload_ids[1] AS upload_id, action_id, action FROM actions
          WHERE action IN ('upload', 'marked_valid', 'marked_invalid') AND upload_ids[1] IS NOT NULL),
ok AS (
    SELECT c.run_id, c.upload_id FROM cands c JOIN marks m ON m.upload_id = c.upload_id AND m.action_id <= c.b
    GROUP BY 1, 2
    HAVING count(*) FILTER (WHERE m.action = 'upload') > 0 AND arg_max(m.action, m.action_id) <> 'marked_invalid'
)
SELECT ok.run_id, ok.upload_id, u.path, p.content, octet_length(p.content) AS n_bytes
FROM ok JOIN (SELECT * FROM uploads WHERE complete) u USING (upload_id)
JOIN payloads p ON p.path = u.path AND p.entry_key IS NOT DISTINCT FROM u.seq_key
