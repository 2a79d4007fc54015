-- Three newest inputs and three newest runs (any code) per analyzer.
WITH inputs AS (
    SELECT DISTINCT an.analyzer_id, 'input' AS role, a.action_id
    FROM analyzers an JOIN actions a
      ON len(list_intersect(coalesce(a.output_formats, []), coalesce(an.input_formats, []))) > 0
      OR len(list_intersect(coalesce(a.output_types, []), coalesce(an.input_types, []))) > 0
),
runs AS (SELECT a.analyzer_id, 'run' AS role, a.action_id FROM actions a JOIN analyzers USING (analyzer_id)
         WHERE a.action = 'analyze'),
both_ AS (SELECT * FROM inputs UNION ALL SELECT * FROM runs),
ranked AS (SELECT *, row_number() OVER (PARTITION BY analyzer_id, role ORDER BY action_id DESC) AS rank FROM both_)
SELECT analyzer_id, role, rank::INT AS rank, action_id FROM ranked WHERE rank <= 3
