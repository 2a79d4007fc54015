-- Per analyzer: input and run marks, how many log positions it trails, and how far in data time.
WITH inputs AS (
    SELECT DISTINCT an.analyzer_id, a.action_id, a.timespans
    FROM analyzers an JOIN actions a
      ON len(list_intersect(coalesce(a.output_formats, []), coalesce(an.input_formats, []))) > 0
      OR len(list_intersect(coalesce(a.output_types, []), coalesce(an.input_types, []))) > 0
),
runs_all AS (
    SELECT a.analyzer_id, a.action_id, a.max_action_id, a.timespans,
           (a.code_url IS NOT DISTINCT FROM an.code_url AND a.code_version IS NOT DISTINCT FROM an.code_version) AS same
    FROM actions a JOIN analyzers an USING (analyzer_id) WHERE a.action = 'analyze'
),
cut AS (SELECT analyzer_id, max(action_id) AS c FROM runs_all WHERE NOT same GROUP BY 1),
runs AS (SELECT r.* FROM runs_all r LEFT JOIN cut USING (analyzer_id) WHERE r.same AND (cut.c IS NULL OR r.action_id > cut.c)),
marks AS (
    SELECT an.analyzer_id,
           coalesce((SELECT max(action_id) FROM inputs i WHERE i.analyzer_id = an.analyzer_id), -1) AS input_mark,
           coalesce((SELECT arg_max(struct_pack(m := max_action_id), action_id).m FROM runs r
                     WHERE r.analyzer_id = an.analyzer_id), -1) AS run_mark
    FROM analyzers an
),
in_stop AS (SELECT analyzer_id, max(sp.stop) AS s FROM (SELECT analyzer_id, unnest(timespans) AS sp FROM inputs) GROUP BY 1),
run_stop AS (SELECT analyzer_id, max(sp.stop) AS s FROM (SELECT analyzer_id, unnest(timespans) AS sp FROM runs) GROUP BY 1)
SELECT m.analyzer_id, m.input_mark::BIGINT AS input_mark, m.run_mark::BIGINT AS run_mark,
       greatest(m.input_mark - m.run_mark, 0)::BIGINT AS behind_actions,
       (epoch_us(i.s) - epoch_us(r.s)) / 1e6 AS behind_time_s
FROM marks m LEFT JOIN in_stop i USING (analyzer_id) LEFT JOIN run_stop r USING (analyzer_id)
