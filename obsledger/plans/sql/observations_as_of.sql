-- Observations valid as of the lower median of the log's analyze ids.
WITH b AS (SELECT quantile_disc(action_id, 0.5) AS as_of FROM actions WHERE action = 'analyze'),
h AS (SELECT obs_id, analyzer_id, list_sort(list_filter(action_ids, lambda e: e.id <= as_of), 'DESC') AS hist
      FROM observations, b)
SELECT obs_id, analyzer_id, hist[1].id AS since_action_id FROM h WHERE len(hist) > 0 AND hist[1].valid
