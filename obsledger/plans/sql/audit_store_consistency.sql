-- Every observation that breaks a rule of the store, one rule after the other.
WITH runs AS (
    SELECT * FROM actions WHERE action = 'analyze'
), changes AS (
    SELECT o.obs_id, o.analyzer_id, o.e.id AS id, o.pos = o.n AS creation, o.time_from, o.time_to, o.conditions, o.sources,
           r.action_id, r.timespans, r.output_types, r.max_action_id
    FROM (SELECT *, len(action_ids) AS n, unnest(range(1, len(action_ids) + 1)) AS pos, unnest(action_ids) AS e FROM observations) o
    LEFT JOIN runs r ON r.action_id = o.e.id AND r.analyzer_id = o.analyzer_id
), upl AS (
    SELECT o.obs_id, o.analyzer_id, o.valid, o.id, a.action_id, a.output_formats, n.input_formats
    FROM (SELECT obs_id, analyzer_id, action_ids[1].valid AS valid, unnest(sources.upl) AS id FROM observations) o
    LEFT JOIN actions a ON a.action = 'upload' AND a.action_id = o.id LEFT JOIN analyzers n ON n.analyzer_id = o.analyzer_id
)
SELECT DISTINCT obs_id, analyzer_id, 'unlogged change' AS rule FROM changes WHERE id IS NOT NULL AND action_id IS NULL
UNION ALL
SELECT DISTINCT obs_id, analyzer_id, 'out of scope' FROM changes c WHERE timespans IS NOT NULL AND len(list_filter(timespans,
    lambda s: coalesce(s.start <= time_from AND time_from <= s.stop AND (time_to IS NULL OR (s.start <= time_to AND time_to <= s.stop)), false))) = 0
UNION ALL
SELECT DISTINCT obs_id, analyzer_id, 'undeclared condition' FROM changes
WHERE creation AND len(list_filter(conditions, lambda c: NOT list_contains(output_types, c))) > 0
UNION ALL
SELECT DISTINCT obs_id, analyzer_id, 'unseen source' FROM changes
WHERE creation AND len(list_filter(sources.upl, lambda u: u > max_action_id)) > 0
UNION ALL
SELECT obs_id, analyzer_id, 'unknown source' FROM upl WHERE id IS NOT NULL AND action_id IS NULL
UNION
SELECT obs_id, analyzer_id, 'unknown source' FROM (SELECT obs_id, analyzer_id, unnest(sources.obs) AS parent FROM observations)
WHERE parent IS NOT NULL AND parent NOT IN (SELECT obs_id FROM observations)
UNION ALL
SELECT DISTINCT obs_id, analyzer_id, 'dropped format' FROM upl
WHERE valid AND output_formats IS NOT NULL AND input_formats IS NOT NULL AND NOT list_has_any(output_formats, input_formats)
