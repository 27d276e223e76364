-- Surveyed sidewalk parts that have two distinct vertices somewhere.
WITH parts AS (
  SELECT s.survey_id, CAST(g.pos - 1 AS INTEGER) AS part, g.line AS geometry, s.region
  FROM survey_lines s, unnest(s.geometry) WITH ORDINALITY AS g(line, pos)
  WHERE s.layer_name = 'sidewalks'
)
SELECT survey_id, part, geometry, region FROM parts
WHERE len(geometry) >= 2
  AND list_bool_or(list_transform(geometry, lambda p: p.x IS DISTINCT FROM geometry[1].x OR p.y IS DISTINCT FROM geometry[1].y))
