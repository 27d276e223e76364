-- Bounds and center of every region's street vertices.
WITH v AS (SELECT region, unnest(geometry) AS p FROM centerlines),
f AS (
  SELECT region, p.x AS x, p.y AS y FROM v
  WHERE p IS NOT NULL AND coalesce(isfinite(p.x), false) AND coalesce(isfinite(p.y), false)
)
SELECT region, min(x) AS minx, min(y) AS miny, max(x) AS maxx, max(y) AS maxy,
       (min(x) + max(x)) / 2 AS cx, (min(y) + max(y)) / 2 AS cy
FROM f GROUP BY region
