-- Currently valid observations per analyzer, condition and UTC day, with distinct targets.
WITH cur AS (SELECT obs_id, analyzer_id, CAST(time_from AS DATE) AS day, path[-1] AS tgt,
                    unnest(list_distinct(conditions)) AS condition
             FROM observations WHERE len(action_ids) > 0 AND action_ids[1].valid)
SELECT analyzer_id, condition, day, count(*) AS n_obs, count(DISTINCT tgt) AS n_targets
FROM cur GROUP BY 1, 2, 3
