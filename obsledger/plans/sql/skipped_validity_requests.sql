-- Validity requests that log nothing: the upload was never admitted, or the flag is missing.
WITH adm AS (SELECT DISTINCT unnest(upload_ids) AS upload_id FROM actions WHERE action = 'upload')
SELECT request_id, upload_id, valid, CASE WHEN upload_id NOT IN (SELECT upload_id FROM adm) THEN 'unknown upload'
                                          ELSE 'no flag' END AS reason
FROM validity_requests WHERE upload_id NOT IN (SELECT upload_id FROM adm) OR valid IS NULL
