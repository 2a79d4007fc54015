-- Current observations with the code that made them and every raw file they derive from, at any depth.
WITH RECURSIVE parents AS (
    SELECT obs_id, unnest(sources.obs) AS parent FROM observations
), reach AS (
    SELECT obs_id, obs_id AS source FROM observations WHERE action_ids[1].valid
    UNION
    SELECT r.obs_id, p.parent FROM reach r JOIN parents p ON p.obs_id = r.source
), marks AS (
    SELECT upload_ids[1] AS upload_id, action_id, action FROM actions WHERE action IN ('upload', 'marked_valid', 'marked_invalid')
), state AS (
    SELECT upload_id, arg_max(action, action_id) = 'marked_invalid' AS retracted FROM marks GROUP BY 1
), uploaded AS (
    SELECT a.action_id, u.path, s.retracted
    FROM (SELECT action_id, unnest(upload_ids) AS upload_id FROM actions WHERE action = 'upload') a
    LEFT JOIN uploads u USING (upload_id) LEFT JOIN state s USING (upload_id)
), named AS (
    SELECT r.obs_id, unnest(o.sources.upl) AS action_id FROM reach r JOIN observations o ON o.obs_id = r.source
), files AS (
    SELECT obs_id, list_sort(list(DISTINCT path) FILTER (WHERE path IS NOT NULL)) AS raw_files, bool_or(retracted) AS has_retracted
    FROM named JOIN uploaded USING (action_id) GROUP BY obs_id
)
SELECT o.obs_id, o.analyzer_id, o.conditions, o.time_from, o.time_to, o.path, o.value, a.code_url, a.code_version,
       coalesce(f.raw_files, []) AS raw_files, coalesce(f.has_retracted, false) AS has_retracted
FROM observations o LEFT JOIN files f USING (obs_id)
LEFT JOIN actions a ON a.action = 'analyze' AND a.action_id = o.action_ids[-1].id
WHERE o.action_ids[1].valid
