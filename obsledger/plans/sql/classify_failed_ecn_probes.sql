-- Failed ECN probes: broken if anything reached the target within a day, offline if another format failed to.
WITH marks AS (
    SELECT upload_ids[1] AS upload_id, action_id, action FROM actions WHERE action IN ('upload', 'marked_valid', 'marked_invalid')
), live AS (
    SELECT upload_id, min(action_id) FILTER (WHERE action = 'upload') AS admitted FROM marks GROUP BY 1
    HAVING bool_or(action = 'upload') AND arg_max(action, action_id) <> 'marked_invalid'
), named AS (
    SELECT upload_id, path, seq_key, format FROM uploads JOIN live USING (upload_id) WHERE complete
), lines AS (
    -- Bytes shown as text keep ASCII lines readable; other bytes and garbage leave no valid JSON.
    SELECT u.upload_id, u.format, string_split(replace(replace(p.content::VARCHAR, '\x22', '"'), '\x27', ''''), '\x0A') AS l
    FROM named u JOIN payloads p ON p.path = u.path AND p.entry_key IS NOT DISTINCT FROM u.seq_key
), numbered AS (
    SELECT * EXCLUDE (l), unnest(l) AS line, unnest(range(1, len(l) + 1)) AS line_no FROM lines
), cells AS (
    SELECT *, string_split(line, ',') AS c FROM numbered WHERE NOT json_valid(line)
), found AS (
    SELECT upload_id, line_no, format, try_cast(j->>'$.time' AS TIMESTAMP) AS time, j->>'$.dip' AS dip, (j->>'$.ok') = 'true' AS ok
    FROM (SELECT *, line::JSON AS j FROM numbered WHERE json_valid(line)) WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.time') = 'VARCHAR' AND json_type(j, '$.sip') = 'VARCHAR' AND json_type(j, '$.dip') = 'VARCHAR' AND json_type(j, '$.ok') = 'BOOLEAN'
    UNION ALL SELECT upload_id, line_no, format, try_cast(c[1] AS TIMESTAMP), c[3], true FROM cells WHERE len(c) = 4 AND regexp_full_match(c[4], ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
), timed AS (
    SELECT * FROM found WHERE time IS NOT NULL
)
SELECT upload_id, line_no, time, dip,
       CASE WHEN EXISTS (SELECT 1 FROM timed o WHERE o.dip = f.dip AND o.ok AND o.time BETWEEN f.time - INTERVAL 24 HOURS AND f.time + INTERVAL 24 HOURS)
            THEN 'ecn.connectivity.broken'
            WHEN EXISTS (SELECT 1 FROM timed o WHERE o.dip = f.dip AND NOT o.ok AND o.format IS DISTINCT FROM 'ecn-probe-ndjson'
                         AND o.time BETWEEN f.time - INTERVAL 24 HOURS AND f.time + INTERVAL 24 HOURS)
            THEN 'ecn.connectivity.offline' END AS condition
FROM timed f WHERE NOT ok AND format = 'ecn-probe-ndjson'
