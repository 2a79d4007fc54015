-- Stored rows of a time-scoped run's analyzer lying inside one of its spans, valid or not.
WITH spans AS (SELECT run_id, analyzer_id, unnest(timespans) AS sp FROM run_scopes WHERE coalesce(len(timespans), 0) > 0)
SELECT DISTINCT s.run_id, o.obs_id, o.action_ids[1].valid AS valid
FROM spans s JOIN observations o ON o.analyzer_id = s.analyzer_id
WHERE s.sp.start <= o.time_from
  AND (CASE WHEN o.is_range THEN o.time_to <= s.sp.stop ELSE o.time_from <= s.sp.stop END)
