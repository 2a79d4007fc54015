-- Per target and day, whether ECN breakage depends on the path or on the site, from one pass over the final log.
WITH marks AS (
    SELECT upload_ids[1] AS upload_id, action_id, action FROM actions WHERE action IN ('upload', 'marked_valid', 'marked_invalid')
), live AS (
    SELECT upload_id FROM marks GROUP BY 1
    HAVING bool_or(action = 'upload') AND arg_max(action, action_id) <> 'marked_invalid'
), lines AS (
    -- Bytes shown as text keep ASCII lines readable; other bytes and garbage leave no valid JSON.
    SELECT unnest(string_split(replace(replace(p.content::VARCHAR, '\x22', '"'), '\x27', ''''), '\x0A')) AS line
    FROM uploads u JOIN live USING (upload_id)
    JOIN payloads p ON p.path = u.path AND p.entry_key IS NOT DISTINCT FROM u.seq_key
    WHERE u.complete AND u.format = 'ecn-probe-ndjson'
), probes AS (
    SELECT line::JSON AS j FROM lines WHERE json_valid(line)
), seen AS (
    SELECT j->>'$.dip' AS dip, try_cast(j->>'$.time' AS TIMESTAMP)::DATE AS day, (j->>'$.ok')::BOOLEAN AS ok FROM probes
    WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.time') = 'VARCHAR' AND json_type(j, '$.sip') = 'VARCHAR'
      AND json_type(j, '$.dip') = 'VARCHAR' AND json_type(j, '$.ok') = 'BOOLEAN'
)
SELECT dip, day, CASE WHEN bool_or(ok) THEN 'ecn.path.dependent' ELSE 'ecn.site.dependent' END AS condition,
       count(*) FILTER (WHERE ok) AS n_working, count(*) FILTER (WHERE NOT ok) AS n_broken
FROM seen WHERE day IS NOT NULL GROUP BY dip, day HAVING bool_or(NOT ok)
