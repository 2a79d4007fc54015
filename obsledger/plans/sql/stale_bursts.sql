-- Whole input bursts (gap zero) that touch a stale range, per time-scoped analyzer.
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
b_raw AS (SELECT analyzer_id, start, stop FROM (
              SELECT analyzer_id, sp.start AS start, sp.stop AS stop
              FROM (SELECT analyzer_id, unnest(timespans) AS sp FROM inputs))
          WHERE start IS NOT NULL AND stop IS NOT NULL AND start <= stop),
bf AS (SELECT *, CASE WHEN max(stop) OVER (PARTITION BY analyzer_id ORDER BY start, stop
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) >= start THEN 0 ELSE 1 END AS nw FROM b_raw),
bg AS (SELECT *, sum(nw) OVER (PARTITION BY analyzer_id ORDER BY start, stop, nw DESC ROWS UNBOUNDED PRECEDING) AS gg FROM bf),
bursts AS (SELECT analyzer_id, min(start) AS start, max(stop) AS stop FROM bg GROUP BY analyzer_id, gg)
SELECT DISTINCT b.analyzer_id, b.start, b.stop FROM bursts b JOIN stale s
  ON b.analyzer_id = s.analyzer_id AND b.start <= s.stop AND s.start <= b.stop
