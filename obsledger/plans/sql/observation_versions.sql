-- One row per validity history entry; step counts from 1 for the oldest entry.
SELECT obs_id, e.id AS action_id, e.valid AS valid, (n - pos + 1)::INT AS step
FROM (SELECT obs_id, len(action_ids) AS n, unnest(action_ids) AS e, unnest(generate_series(1, len(action_ids))) AS pos
      FROM observations WHERE len(action_ids) > 0)
