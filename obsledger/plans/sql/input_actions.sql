-- Log entries feeding each analyzer: output formats meet input formats or output types meet input types.
SELECT DISTINCT an.analyzer_id, a.action_id, a.action
FROM analyzers an JOIN actions a
  ON len(list_intersect(coalesce(a.output_formats, []), coalesce(an.input_formats, []))) > 0
  OR len(list_intersect(coalesce(a.output_types, []), coalesce(an.input_types, []))) > 0
