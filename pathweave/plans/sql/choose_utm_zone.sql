-- UTM zone and EPSG code per region from the center of its street extent (half-even rounding).
WITH v AS (SELECT region, unnest(geometry) AS p FROM centerlines),
f AS (
  SELECT region, p.x AS x, p.y AS y FROM v
  WHERE p IS NOT NULL AND coalesce(isfinite(p.x), false) AND coalesce(isfinite(p.y), false)
), e AS (
  SELECT region, (min(x) + max(x)) / 2 AS cx, (min(y) + max(y)) / 2 AS cy FROM f GROUP BY region
), z AS (
  SELECT region, cy, CAST(least(greatest(round_even((183 + cx) / 6, 0), 1), 60) AS INTEGER) AS zone FROM e
)
SELECT region, zone, CAST(32700 - 100 * round_even((45 + cy) / 90, 0) + zone AS INTEGER) AS epsg FROM z
