-- Whole payload files joined to the uploads naming them by path and base name.
SELECT u.upload_id, p.path, p.content, octet_length(p.content) AS n_bytes
FROM payloads p JOIN uploads u
  ON p.entry_key IS NULL AND u.seq_key IS NULL AND u.path = p.path
 AND u.file_name = regexp_extract(p.path, '[^/]*$')
