-- Payload rows no upload names, and uploads naming no payload row.
SELECT 'payload' AS side, p.path, p.entry_key, NULL::VARCHAR AS upload_id FROM payloads p
WHERE NOT EXISTS (SELECT 1 FROM uploads u WHERE u.path = p.path AND u.seq_key IS NOT DISTINCT FROM p.entry_key)
UNION ALL
SELECT 'upload', u.path, u.seq_key, u.upload_id FROM uploads u
WHERE NOT EXISTS (SELECT 1 FROM payloads p WHERE u.path = p.path AND u.seq_key IS NOT DISTINCT FROM p.entry_key)
