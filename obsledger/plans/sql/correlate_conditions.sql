-- Pairs of conditions on targets and days that were tested for both.
WITH seen AS (
    SELECT path[-1] AS target, time_from::DATE AS day, analyzer_id, conditions FROM observations
    WHERE action_ids[1].valid AND path[-1] NOT IN ('', '*')
), tests AS (
    SELECT target, day, unnest(conditions) AS condition, true AS shown FROM seen
    UNION ALL SELECT target, day, unnest(output_types), false FROM seen JOIN analyzers USING (analyzer_id)
), cases AS (
    SELECT target, day, condition, bool_or(shown) AS shown FROM tests WHERE condition IS NOT NULL GROUP BY ALL
), counts AS (
    SELECT a.condition AS condition_a, b.condition AS condition_b, count(*) AS n_cases, count(*) FILTER (WHERE a.shown) AS n_a,
           count(*) FILTER (WHERE b.shown) AS n_b, count(*) FILTER (WHERE a.shown AND b.shown) AS n_both
    FROM cases a JOIN cases b ON a.target = b.target AND a.day = b.day AND a.condition < b.condition GROUP BY ALL
)
SELECT *, CASE WHEN n_a > 0 AND n_b > 0 THEN n_both * n_cases / (n_a * n_b) END AS lift FROM counts
