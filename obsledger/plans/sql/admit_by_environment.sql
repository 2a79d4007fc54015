-- Uploads admitted into production, after its log, and into an empty trial that takes only large measurements.
WITH ready AS (
    SELECT * FROM uploads WHERE complete AND format IS NOT NULL AND start_time IS NOT NULL AND stop_time IS NOT NULL
), logged AS (
    SELECT unnest(upload_ids) AS upload_id FROM actions WHERE action = 'upload'
), large AS (
    SELECT * FROM ready WHERE json_valid(extra) AND json_type(extra::JSON) = 'OBJECT'
      AND json_type(extra::JSON, '$.msmt_count') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND (extra::JSON->>'$.msmt_count')::DOUBLE >= 1000
)
SELECT 'prod' AS environment, upload_id, true AS valid,
       (SELECT coalesce(max(action_id), -1) FROM actions) + row_number() OVER (ORDER BY uploaded_at, upload_id) AS action_id
FROM ready WHERE upload_id NOT IN (SELECT upload_id FROM logged WHERE upload_id IS NOT NULL)
UNION ALL
SELECT 'trial', upload_id, true, row_number() OVER (ORDER BY uploaded_at, upload_id) - 1 FROM large
