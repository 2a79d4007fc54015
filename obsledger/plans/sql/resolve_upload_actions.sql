-- Admitting action and first timespan of every upload a declared run lists.
WITH listed AS (SELECT DISTINCT run_id, unnest(upload_ids) AS upload_id FROM run_scopes WHERE upload_ids IS NOT NULL),
ups AS (SELECT u AS upload_id, arg_min(struct_pack(id := action_id, sp := timespans[1]), action_id) AS a
        FROM (SELECT unnest(upload_ids) AS u, action_id, timespans FROM actions WHERE action = 'upload') GROUP BY 1)
SELECT l.run_id, l.upload_id, ups.a.id AS admit_action_id, ups.a.sp.start AS start, ups.a.sp.stop AS stop,
       ups.a.id IS NOT NULL AS known
FROM listed l LEFT JOIN ups USING (upload_id)
