-- Streets whose bounding box meets the extent of their region's surveyed sidewalks (edges included).
WITH sv AS (
  SELECT s.region, p.x AS x, p.y AS y
  FROM survey_lines s, unnest(s.geometry) AS g(line), unnest(g.line) AS v(p)
  WHERE s.layer_name = 'sidewalks' AND p IS NOT NULL AND coalesce(isfinite(p.x), false) AND coalesce(isfinite(p.y), false)
), ext AS (
  SELECT region, min(x) AS x0, min(y) AS y0, max(x) AS x1, max(y) AS y1 FROM sv GROUP BY region
), verts AS (
  SELECT c.objectid, p.x AS x, p.y AS y
  FROM centerlines c, unnest(c.geometry) AS v(p)
  WHERE p IS NOT NULL AND coalesce(isfinite(p.x), false) AND coalesce(isfinite(p.y), false)
), boxes AS (
  SELECT objectid, min(x) AS bx0, min(y) AS by0, max(x) AS bx1, max(y) AS by1 FROM verts GROUP BY objectid
)
SELECT c.objectid, c.geometry, c.region
FROM centerlines c JOIN boxes b ON b.objectid = c.objectid JOIN ext e ON e.region = c.region
WHERE b.bx0 <= e.x1 AND b.bx1 >= e.x0 AND b.by0 <= e.y1 AND b.by1 >= e.y0
