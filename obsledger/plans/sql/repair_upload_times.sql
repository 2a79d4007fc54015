-- Time ranges of uploads that are missing or leave out some of their measurements.
WITH lines AS (
    -- Bytes shown as text keep ASCII lines readable; other bytes and garbage leave no valid JSON.
    SELECT u.upload_id, string_split(replace(replace(p.content::VARCHAR, '\x22', '"'), '\x27', ''''), '\x0A') AS l
    FROM (SELECT * FROM uploads WHERE complete) u JOIN payloads p ON p.path = u.path AND p.entry_key IS NOT DISTINCT FROM u.seq_key
), numbered AS (
    SELECT * EXCLUDE (l), unnest(l) AS line, unnest(range(1, len(l) + 1)) AS line_no FROM lines
), cells AS (
    SELECT *, string_split(line, ',') AS c FROM numbered WHERE NOT json_valid(line)
), times AS (
    SELECT upload_id, try_cast(j->>'$.time' AS TIMESTAMP) AS time FROM (SELECT *, line::JSON AS j FROM numbered WHERE json_valid(line)) WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.time') = 'VARCHAR' AND json_type(j, '$.sip') = 'VARCHAR' AND json_type(j, '$.dip') = 'VARCHAR'
    UNION ALL SELECT upload_id, try_cast(c[1] AS TIMESTAMP) FROM cells WHERE len(c) = 4 AND regexp_full_match(c[4], ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
), ranges AS (
    SELECT upload_id, min(time) AS first, max(time) AS last FROM times WHERE time IS NOT NULL GROUP BY 1
), fixed AS (
    SELECT upload_id, least(u.start_time, u.stop_time, first) AS start_time, greatest(u.start_time, u.stop_time, last) AS stop_time,
           u.start_time AS s, u.stop_time AS e, u.format
    FROM uploads u JOIN ranges USING (upload_id)
)
SELECT upload_id, start_time, stop_time, format IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM actions a WHERE a.action = 'upload' AND list_contains(a.upload_ids, f.upload_id)) AS admissible
FROM fixed f WHERE s IS DISTINCT FROM start_time OR e IS DISTINCT FROM stop_time
