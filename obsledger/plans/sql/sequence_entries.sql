-- Container entries joined to the uploads naming them by (path, seq_key).
SELECT u.upload_id, p.path, p.entry_key, p.content, octet_length(p.content) AS n_bytes
FROM payloads p JOIN uploads u ON u.path = p.path AND u.seq_key = p.entry_key
