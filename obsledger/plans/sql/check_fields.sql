-- Staged rows whose JSON object does not have exactly the six required top-level fields.
WITH d AS (SELECT run_id, raw, json_valid(raw) AND json_type(raw) = 'OBJECT' AS is_obj FROM staged_rows)
SELECT run_id,
       CASE WHEN json_valid(raw) THEN json_extract_string(raw, '$._id') END AS doc_id,
       CASE WHEN is_obj THEN len(json_keys(raw))::INT END AS n_keys
FROM d
WHERE NOT is_obj OR list_sort(json_keys(raw)) <> ['_id', 'conditions', 'path', 'sources', 'time', 'value']
