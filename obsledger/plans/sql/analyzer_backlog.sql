-- One row per analyzer: stale range count or pending upload count, high-water mark and whether it has work.
WITH an AS (
    SELECT * FROM analyzers WHERE NOT coalesce(direct, false)
),
inputs AS (
    SELECT DISTINCT an.analyzer_id, a.action_id, a.timespans
    FROM an JOIN actions a
      ON len(list_intersect(coalesce(a.output_formats, []), coalesce(an.input_formats, []))) > 0
      OR len(list_intersect(coalesce(a.output_types, []), coalesce(an.input_types, []))) > 0
),
runs_all AS (
    SELECT a.analyzer_id, a.action_id, a.timespans,
           (a.code_url IS NOT DISTINCT FROM an.code_url
            AND a.code_version IS NOT DISTINCT FROM an.code_version) AS same
    FROM actions a JOIN an USING (analyzer_id)
    WHERE a.action = 'analyze'
),
cut AS (SELECT analyzer_id, max(action_id) AS c FROM runs_all WHERE NOT same GROUP BY 1),
runs AS (
    SELECT r.analyzer_id, r.action_id, r.timespans
    FROM runs_all r LEFT JOIN cut USING (analyzer_id)
    WHERE r.same AND (cut.c IS NULL OR r.action_id > cut.c)
),
in_spans AS (
    SELECT DISTINCT analyzer_id, action_id, sp.start AS s, sp.stop AS e
    FROM (SELECT analyzer_id, action_id, unnest(timespans) AS sp FROM inputs)
    WHERE sp.start IS NOT NULL AND sp.stop IS NOT NULL AND sp.start <= sp.stop
),
run_spans AS (
    SELECT analyzer_id, action_id AS bound, sp.start AS c, sp.stop AS d
    FROM (SELECT analyzer_id, action_id, unnest(timespans) AS sp FROM runs)
    WHERE sp.start IS NOT NULL AND sp.stop IS NOT NULL AND sp.start <= sp.stop
),
pairs AS (
    SELECT i.analyzer_id, i.action_id, i.s, i.e, r.c, r.d
    FROM in_spans i JOIN run_spans r
      ON i.analyzer_id = r.analyzer_id AND r.bound >= i.action_id AND r.c <= i.e AND i.s <= r.d
),
ordered AS (
    SELECT *,
           greatest(s, coalesce(max(d) OVER (PARTITION BY analyzer_id, action_id, s, e ORDER BY c, d
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), s)) AS p,
           max(d) OVER (PARTITION BY analyzer_id, action_id, s, e) AS last_d,
           row_number() OVER (PARTITION BY analyzer_id, action_id, s, e ORDER BY c, d) AS rn
    FROM pairs
),
pieces AS (
    SELECT analyzer_id, p AS start, c AS stop FROM ordered WHERE p < c
    UNION ALL
    SELECT analyzer_id, last_d, e FROM ordered WHERE rn = 1 AND last_d < e
    UNION ALL
    SELECT i.analyzer_id, i.s, i.e FROM in_spans i
    WHERE NOT EXISTS (SELECT 1 FROM pairs p
                      WHERE p.analyzer_id = i.analyzer_id AND p.action_id = i.action_id
                        AND p.s = i.s AND p.e = i.e)
),
flagged AS (
    SELECT *, CASE WHEN max(stop) OVER (PARTITION BY analyzer_id ORDER BY start, stop
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) >= start
                   THEN 0 ELSE 1 END AS new_group
    FROM pieces
),
grouped AS (
    SELECT *, sum(new_group) OVER (PARTITION BY analyzer_id ORDER BY start, stop, new_group DESC
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g
    FROM flagged
),
stale AS (SELECT analyzer_id, min(start) AS start, max(stop) AS stop
FROM grouped GROUP BY analyzer_id, g),
m_inputs AS (
    SELECT an.analyzer_id, max(a.action_id) AS m
    FROM analyzers an JOIN actions a
      ON len(list_intersect(coalesce(a.output_formats, []), coalesce(an.input_formats, []))) > 0
      OR len(list_intersect(coalesce(a.output_types, []), coalesce(an.input_types, []))) > 0
    GROUP BY 1
),
m_runs_all AS (
    SELECT a.analyzer_id, a.action_id, a.max_action_id,
           (a.code_url IS NOT DISTINCT FROM an.code_url AND a.code_version IS NOT DISTINCT FROM an.code_version) AS same
    FROM actions a JOIN analyzers an USING (analyzer_id) WHERE a.action = 'analyze'
),
m_cut AS (SELECT analyzer_id, max(action_id) AS c FROM m_runs_all WHERE NOT same GROUP BY 1),
m_runs AS (SELECT r.* FROM m_runs_all r LEFT JOIN m_cut USING (analyzer_id) WHERE r.same AND (m_cut.c IS NULL OR r.action_id > m_cut.c)),
m_newest AS (SELECT analyzer_id, arg_max(struct_pack(m := max_action_id), action_id).m AS m FROM m_runs GROUP BY 1),
marks AS (SELECT an.analyzer_id, coalesce(i.m, -1)::BIGINT AS input_mark, coalesce(n.m, -1)::BIGINT AS run_mark,
       greatest(coalesce(i.m, -1), coalesce(n.m, -1))::BIGINT AS mark
FROM analyzers an LEFT JOIN m_inputs i USING (analyzer_id) LEFT JOIN m_newest n USING (analyzer_id)),
d_inputs AS (
    SELECT an.analyzer_id, a.upload_ids[1] AS upload_id, max(a.action_id) AS last_id
    FROM analyzers an JOIN actions a
      ON len(list_intersect(coalesce(a.output_formats, []), coalesce(an.input_formats, []))) > 0
      OR len(list_intersect(coalesce(a.output_types, []), coalesce(an.input_types, []))) > 0
    WHERE coalesce(an.direct, false) AND a.upload_ids[1] IS NOT NULL GROUP BY 1, 2
),
d_runs_all AS (
    SELECT a.analyzer_id, a.action_id, a.max_action_id, a.upload_ids,
           (a.code_url IS NOT DISTINCT FROM an.code_url AND a.code_version IS NOT DISTINCT FROM an.code_version) AS same
    FROM actions a JOIN analyzers an USING (analyzer_id) WHERE a.action = 'analyze' AND coalesce(an.direct, false)
),
d_cut AS (SELECT analyzer_id, max(action_id) AS c FROM d_runs_all WHERE NOT same GROUP BY 1),
d_runs AS (SELECT r.analyzer_id, r.max_action_id, unnest(r.upload_ids) AS upload_id
           FROM d_runs_all r LEFT JOIN d_cut USING (analyzer_id) WHERE r.same AND (d_cut.c IS NULL OR r.action_id > d_cut.c)),
pending AS (SELECT analyzer_id, count(*) AS n FROM d_inputs i
            WHERE NOT EXISTS (SELECT 1 FROM d_runs r WHERE r.analyzer_id = i.analyzer_id AND r.upload_id = i.upload_id
                                                      AND r.max_action_id >= i.last_id) GROUP BY 1),
ranges AS (SELECT analyzer_id, count(*) AS n FROM stale GROUP BY 1)
SELECT a.analyzer_id,
       CASE WHEN NOT coalesce(a.direct, false) THEN coalesce(r.n, 0) END AS stale_ranges,
       CASE WHEN coalesce(a.direct, false) THEN coalesce(p.n, 0) END AS pending_uploads,
       m.mark AS high_water_mark,
       coalesce(CASE WHEN coalesce(a.direct, false) THEN coalesce(p.n, 0) ELSE coalesce(r.n, 0) END, 0) > 0 AS has_work
FROM analyzers a LEFT JOIN ranges r USING (analyzer_id) LEFT JOIN pending p USING (analyzer_id)
LEFT JOIN marks m USING (analyzer_id)
