-- Analyzers depending on each upload format directly or through chains, with the shortest depth.
WITH RECURSIVE edges AS (
    SELECT DISTINCT a.analyzer_id AS src, b.analyzer_id AS dst
    FROM analyzers a JOIN analyzers b ON len(list_intersect(coalesce(a.output_types, []), coalesce(b.input_types, []))) > 0
),
reach(format, analyzer_id, depth) AS (
    SELECT DISTINCT unnest(input_formats), analyzer_id, 1 FROM analyzers
    UNION
    SELECT r.format, e.dst, r.depth + 1 FROM reach r JOIN edges e ON e.src = r.analyzer_id
    WHERE r.depth < (SELECT count(*) FROM analyzers)
)
SELECT format, analyzer_id, min(depth)::INT AS depth FROM reach GROUP BY 1, 2
