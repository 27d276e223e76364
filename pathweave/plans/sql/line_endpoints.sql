-- First and last vertex of every surveyed sidewalk part.
WITH parts AS (
  SELECT s.survey_id, CAST(g.pos - 1 AS INTEGER) AS part, g.line
  FROM survey_lines s, unnest(s.geometry) WITH ORDINALITY AS g(line, pos)
  WHERE s.layer_name = 'sidewalks'
)
SELECT survey_id, part, true AS is_start, line[1] AS point FROM parts WHERE len(line) >= 1
UNION ALL
SELECT survey_id, part, false AS is_start, line[len(line)] AS point FROM parts WHERE len(line) >= 1
