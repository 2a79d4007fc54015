-- Per analyzer and committing action: rows added (oldest entry), revived and retired.
WITH e AS (SELECT analyzer_id, len(action_ids) AS n, unnest(action_ids) AS en,
                  unnest(generate_series(1, len(action_ids))) AS pos
           FROM observations WHERE len(action_ids) > 0)
SELECT analyzer_id, en.id AS action_id,
       count(*) FILTER (WHERE pos = n) AS n_added,
       count(*) FILTER (WHERE pos < n AND en.valid) AS n_revived,
       count(*) FILTER (WHERE pos < n AND NOT en.valid) AS n_retired
FROM e GROUP BY 1, 2
