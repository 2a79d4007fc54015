-- Every upload with the payload it names: a container entry or a whole file.
SELECT u.upload_id, CASE WHEN u.seq_key IS NOT NULL THEN 'entry' ELSE 'file' END AS kind, u.path, p.content
FROM uploads u JOIN payloads p ON u.path = p.path AND u.seq_key IS NOT DISTINCT FROM p.entry_key
