-- Path elements on broken ECN paths and on no working one, and how often each is the only such element.
WITH seen AS (
    SELECT obs_id, path[-1] AS target, list_contains(conditions, 'ecn.connectivity.broken') AS broken, unnest(list_distinct(path)) AS element
    FROM observations
    WHERE action_ids[1].valid
      AND list_contains(conditions, 'ecn.connectivity.broken') <> list_contains(conditions, 'ecn.connectivity.works')
), known AS (
    SELECT * FROM seen WHERE element IS NOT NULL AND element NOT IN ('', '*')
), suspects AS (
    SELECT element FROM known GROUP BY element HAVING bool_and(broken)
), found AS (
    SELECT *, count(*) OVER (PARTITION BY obs_id) AS n FROM known JOIN suspects USING (element)
)
SELECT element, count(*) AS n_broken, count(*) FILTER (WHERE n = 1) AS n_sole, count(DISTINCT target) AS n_targets
FROM found GROUP BY element
