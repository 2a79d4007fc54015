-- Results of the main ECN analyzer, and why a commit over two time spans would reject them.
WITH marks AS (
    SELECT upload_ids[1] AS upload_id, action_id, action FROM actions WHERE action IN ('upload', 'marked_valid', 'marked_invalid')
), live AS (
    SELECT upload_id, min(action_id) FILTER (WHERE action = 'upload') AS admitted FROM marks GROUP BY 1
    HAVING bool_or(action = 'upload') AND arg_max(action, action_id) <> 'marked_invalid'
), named AS (
    SELECT u.upload_id, u.path, u.seq_key, a.output_types FROM uploads u JOIN live USING (upload_id)
    JOIN analyzers a ON a.analyzer_id = 'an-ecn-campaign-main' AND list_contains(a.input_formats, u.format) WHERE u.complete
), lines AS (
    -- Bytes shown as text keep ASCII lines readable; other bytes and garbage leave no valid JSON.
    SELECT u.upload_id, u.output_types, string_split(replace(replace(p.content::VARCHAR, '\x22', '"'), '\x27', ''''), '\x0A') AS l
    FROM named u JOIN payloads p ON p.path = u.path AND p.entry_key IS NOT DISTINCT FROM u.seq_key
), numbered AS (
    SELECT * EXCLUDE (l), unnest(l) AS line, unnest(range(1, len(l) + 1)) AS line_no FROM lines
), results AS (
    SELECT upload_id, line_no, output_types, try_cast(j->>'$.time' AS TIMESTAMP) AS time,
           CASE WHEN (j->>'$.ok') = 'true' THEN 'ecn.connectivity.works' ELSE 'ecn.connectivity.broken' END AS condition
    FROM (SELECT *, line::JSON AS j FROM numbered WHERE json_valid(line))
    WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.time') = 'VARCHAR' AND json_type(j, '$.sip') = 'VARCHAR' AND json_type(j, '$.dip') = 'VARCHAR' AND json_type(j, '$.ok') = 'BOOLEAN'
)
SELECT upload_id, line_no, time, condition,
       CASE WHEN NOT list_contains(output_types, condition) THEN 'condition(s) not declared in output_types'
            WHEN NOT (date_trunc('second', time) BETWEEN '2026-03-09' AND '2026-03-16'
                      OR date_trunc('second', time) BETWEEN '2026-03-20' AND '2026-03-23') THEN 'timespan' END AS reason
FROM results WHERE time IS NOT NULL
