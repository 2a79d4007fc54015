-- Staged rows holding path and sources where path is not a list or sources is not an object.
WITH d AS (SELECT run_id, raw FROM staged_rows WHERE json_valid(raw) AND json_type(raw) = 'OBJECT'
           AND list_contains(json_keys(raw), 'path') AND list_contains(json_keys(raw), 'sources'))
SELECT run_id, json_extract_string(raw, '$._id') AS doc_id,
       CASE WHEN json_type(raw, '$.path') <> 'ARRAY' THEN 'path field is not a list'
            ELSE 'sources field is not a dict' END AS reason
FROM d WHERE json_type(raw, '$.path') <> 'ARRAY' OR json_type(raw, '$.sources') <> 'OBJECT'
