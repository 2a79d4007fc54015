-- Observations valid as of each run of their analyzer, by looking up each history at each run.
WITH entries AS (
    SELECT obs_id, analyzer_id, unnest(range(1, len(action_ids) + 1)) AS pos, unnest(action_ids) AS e FROM observations
), latest AS (
    SELECT a.action_id, o.obs_id, o.analyzer_id, o.e.id AS since_action_id, o.e.valid AS valid,
           row_number() OVER (PARTITION BY a.action_id, o.obs_id ORDER BY o.e.id DESC, o.pos) AS r
    FROM actions a JOIN entries o ON a.analyzer_id = o.analyzer_id AND o.e.id <= a.action_id WHERE a.action = 'analyze'
)
SELECT action_id, obs_id, analyzer_id, since_action_id FROM latest WHERE r = 1 AND valid
