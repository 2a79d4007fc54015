-- Observations whose newest validity entry is valid.
SELECT obs_id, analyzer_id, time_from, time_to, action_ids[1].id AS since_action_id
FROM observations WHERE len(action_ids) > 0 AND action_ids[1].valid
