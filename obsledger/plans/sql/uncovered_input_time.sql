-- Merged input coverage minus merged coverage of all runs, per analyzer; cut points stay.
WITH inputs AS (
    SELECT DISTINCT an.analyzer_id, a.action_id, a.timespans
    FROM analyzers an JOIN actions a
      ON len(list_intersect(coalesce(a.output_formats, []), coalesce(an.input_formats, []))) > 0
      OR len(list_intersect(coalesce(a.output_types, []), coalesce(an.input_types, []))) > 0
),
in_raw AS (SELECT analyzer_id, sp.start AS start, sp.stop AS stop
           FROM (SELECT analyzer_id, unnest(timespans) AS sp FROM inputs)
           WHERE sp.start IS NOT NULL AND sp.stop IS NOT NULL AND sp.start <= sp.stop),
in_f AS (SELECT *, CASE WHEN max(stop) OVER (PARTITION BY analyzer_id ORDER BY start, stop
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) >= start THEN 0 ELSE 1 END AS nw FROM in_raw),
in_g AS (SELECT *, sum(nw) OVER (PARTITION BY analyzer_id ORDER BY start, stop, nw DESC ROWS UNBOUNDED PRECEDING) AS g FROM in_f),
cover AS (SELECT analyzer_id, min(start) AS s, max(stop) AS e FROM in_g GROUP BY analyzer_id, g),
run_raw AS (SELECT a.analyzer_id, sp.start AS start, sp.stop AS stop
            FROM (SELECT analyzer_id, unnest(timespans) AS sp FROM actions WHERE action = 'analyze') a
            WHERE sp.start IS NOT NULL AND sp.stop IS NOT NULL AND sp.start <= sp.stop
              AND a.analyzer_id IN (SELECT analyzer_id FROM analyzers)),
run_f AS (SELECT *, CASE WHEN max(stop) OVER (PARTITION BY analyzer_id ORDER BY start, stop
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) >= start THEN 0 ELSE 1 END AS nw FROM run_raw),
run_g AS (SELECT *, sum(nw) OVER (PARTITION BY analyzer_id ORDER BY start, stop, nw DESC ROWS UNBOUNDED PRECEDING) AS g FROM run_f),
runs AS (SELECT analyzer_id, min(start) AS c, max(stop) AS d FROM run_g GROUP BY analyzer_id, g),
pairs AS (SELECT i.analyzer_id, i.s, i.e, r.c, r.d FROM cover i JOIN runs r
          ON i.analyzer_id = r.analyzer_id AND r.c <= i.e AND i.s <= r.d),
ordered AS (
    SELECT *, greatest(s, coalesce(max(d) OVER (PARTITION BY analyzer_id, s, e ORDER BY c, d
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), s)) AS p,
              max(d) OVER (PARTITION BY analyzer_id, s, e) AS last_d,
              row_number() OVER (PARTITION BY analyzer_id, s, e ORDER BY c, d) AS rn
    FROM pairs
)
SELECT analyzer_id, p AS start, c AS stop FROM ordered WHERE p < c
UNION ALL
SELECT analyzer_id, last_d, e FROM ordered WHERE rn = 1 AND last_d < e
UNION ALL
SELECT i.analyzer_id, i.s, i.e FROM cover i
WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.analyzer_id = i.analyzer_id AND p.s = i.s AND p.e = i.e)
