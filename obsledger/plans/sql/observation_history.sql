-- Validity changes newest first up to the lower median of the log's analyze ids.
WITH b AS (SELECT quantile_disc(action_id, 0.5) AS as_of FROM actions WHERE action = 'analyze'),
h AS (SELECT obs_id, list_sort(list_filter(action_ids, lambda e: e.id <= as_of), 'DESC') AS history
      FROM observations, b)
SELECT obs_id, history, len(history)::INT AS n_changes, history[1].valid AS valid_now FROM h WHERE len(history) > 0
