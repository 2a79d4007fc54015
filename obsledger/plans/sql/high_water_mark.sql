-- Newest input id, newest current-code run's snapshot bound, and the greater, per analyzer.
WITH inputs AS (
    SELECT an.analyzer_id, max(a.action_id) AS m
    FROM analyzers an JOIN actions a
      ON len(list_intersect(coalesce(a.output_formats, []), coalesce(an.input_formats, []))) > 0
      OR len(list_intersect(coalesce(a.output_types, []), coalesce(an.input_types, []))) > 0
    GROUP BY 1
),
runs_all AS (
    SELECT a.analyzer_id, a.action_id, a.max_action_id,
           (a.code_url IS NOT DISTINCT FROM an.code_url AND a.code_version IS NOT DISTINCT FROM an.code_version) AS same
    FROM actions a JOIN analyzers an USING (analyzer_id) WHERE a.action = 'analyze'
),
cut AS (SELECT analyzer_id, max(action_id) AS c FROM runs_all WHERE NOT same GROUP BY 1),
runs AS (SELECT r.* FROM runs_all r LEFT JOIN cut USING (analyzer_id) WHERE r.same AND (cut.c IS NULL OR r.action_id > cut.c)),
newest AS (SELECT analyzer_id, arg_max(struct_pack(m := max_action_id), action_id).m AS m FROM runs GROUP BY 1)
SELECT an.analyzer_id, coalesce(i.m, -1)::BIGINT AS input_mark, coalesce(n.m, -1)::BIGINT AS run_mark,
       greatest(coalesce(i.m, -1), coalesce(n.m, -1))::BIGINT AS mark
FROM analyzers an LEFT JOIN inputs i USING (analyzer_id) LEFT JOIN newest n USING (analyzer_id)
