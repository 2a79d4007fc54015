-- Length, newline-based line count and SHA-256 of every payload's bytes.
WITH p AS (SELECT path, entry_key, content, hex(content) AS h FROM payloads)
SELECT path, entry_key, octet_length(content) AS n_bytes,
       (len(list_filter(regexp_extract_all(h, '..'), lambda x: x = '0A'))
        + CASE WHEN octet_length(content) > 0 AND right(h, 2) <> '0A' THEN 1 ELSE 0 END)::BIGINT AS n_lines,
       sha256(content) AS sha256
FROM p
