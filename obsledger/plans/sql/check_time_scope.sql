-- Staged JSON objects whose time, cut to whole seconds, lies inside no single span of their run.
WITH runs AS (SELECT run_id, analyzer_id, timespans, upload_ids FROM run_scopes),
adm AS (SELECT u AS upload_id, arg_min(timespans[1], action_id) AS sp
        FROM (SELECT unnest(upload_ids) AS u, action_id, timespans FROM actions WHERE action = 'upload') GROUP BY 1),
spans AS (
    SELECT run_id, sp.start AS s, sp.stop AS e FROM (SELECT run_id, unnest(timespans) AS sp FROM runs)
    UNION ALL
    SELECT r.run_id, a.sp.start, a.sp.stop
    FROM (SELECT DISTINCT run_id, unnest(upload_ids) AS upload_id FROM runs WHERE coalesce(len(timespans), 0) = 0) r
    JOIN adm a USING (upload_id)
),
d AS (
    SELECT s.run_id, s.raw,
           json_valid(s.raw) AND json_type(s.raw) = 'OBJECT' AS is_obj,
           CASE WHEN json_valid(s.raw) THEN json_extract_string(s.raw, '$._id') END AS doc_id,
           a.output_types
    FROM staged_rows s LEFT JOIN runs r USING (run_id) LEFT JOIN analyzers a USING (analyzer_id)
),
f AS (
    SELECT *, is_obj AND list_sort(json_keys(raw)) = ['_id', 'conditions', 'path', 'sources', 'time', 'value'] AS fields_ok
    FROM d
),
p AS (
    SELECT *,
        CASE WHEN fields_ok THEN json_type(raw, '$.conditions') END AS ctype,
        json_type(raw, '$.time') AS ttype,
        CASE WHEN is_obj AND json_type(raw, '$.time') = 'VARCHAR'
             THEN date_trunc('second', TRY_CAST(json_extract_string(raw, '$.time') AS TIMESTAMP)) END AS t_inst,
        CASE WHEN is_obj AND json_type(raw, '$.time') = 'OBJECT'
             THEN date_trunc('second', TRY_CAST(json_extract_string(raw, '$.time.from') AS TIMESTAMP)) END AS t_from,
        CASE WHEN is_obj AND json_type(raw, '$.time') = 'OBJECT'
             THEN date_trunc('second', TRY_CAST(json_extract_string(raw, '$.time.to') AS TIMESTAMP)) END AS t_to
    FROM f
),
q AS (
    SELECT *, coalesce(t_inst, t_from) AS lo, coalesce(t_inst, t_to) AS hi,
        CASE WHEN ctype = 'ARRAY' THEN
            len(list_filter(CAST(json_extract(raw, '$.conditions') AS VARCHAR[]),
                            lambda c: NOT list_contains(coalesce(output_types, []), c))) > 0
             ELSE true END AS cond_bad
    FROM p
),
scoped AS (
    SELECT q.*, EXISTS (SELECT 1 FROM spans sp WHERE sp.run_id = q.run_id AND sp.s <= q.lo AND q.hi <= sp.e
                        AND q.lo IS NOT NULL AND q.hi IS NOT NULL AND q.lo <= q.hi) AS in_scope
    FROM q
)
SELECT run_id, doc_id, json_extract_string(raw, '$.time') AS time_text FROM scoped WHERE is_obj AND NOT in_scope
