-- Complete, fully described uploads that no upload action lists yet.
SELECT upload_id, format, uploaded_at, start_time, stop_time FROM uploads
WHERE coalesce(complete, false) AND format IS NOT NULL AND start_time IS NOT NULL AND stop_time IS NOT NULL
  AND upload_id NOT IN (SELECT unnest(upload_ids) FROM actions WHERE action = 'upload' AND upload_ids IS NOT NULL)
