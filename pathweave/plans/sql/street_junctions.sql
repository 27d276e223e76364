-- Street line ends (6-decimal nodes) of degree 1 or above 2; parallel lines count once, self-loops twice.
WITH named AS (
  SELECT objectid, compkey,
         CASE
           WHEN stname_ord IS NULL THEN 0
           WHEN contains(stname_ord, 'TUNNEL') THEN -1
           WHEN contains(stname_ord, ' BR ') OR contains(stname_ord, ' VI ') OR contains(stname_ord, ' RP ')
             OR suffix(stname_ord, ' BR') OR suffix(stname_ord, ' VI') OR suffix(stname_ord, ' RP') THEN 1
           ELSE 0
         END AS layer
  FROM centerlines
), codes AS (
  SELECT compkey, bool_or(coalesce(segment_type IN (3, 5, 6, 7, 8), false)) AS excluded
  FROM street_structures GROUP BY compkey
), streets AS (
  SELECT c.geometry, c.region FROM centerlines c LEFT JOIN codes k ON k.compkey = c.compkey
  WHERE NOT coalesce(k.excluded, false)
    AND (c.streettype IS NULL OR c.streettype <> 'Alley')
    AND NOT coalesce(contains(c.stname_ord, ' TRL ') OR suffix(c.stname_ord, ' TRL'), false)
    AND len(c.geometry) >= 2
), ends AS (
  SELECT region,
         round_even(geometry[1].x * 1e6, 0) / 1e6 AS ux, round_even(geometry[1].y * 1e6, 0) / 1e6 AS uy,
         round_even(geometry[len(geometry)].x * 1e6, 0) / 1e6 AS vx, round_even(geometry[len(geometry)].y * 1e6, 0) / 1e6 AS vy
  FROM streets
), edges AS (
  SELECT DISTINCT region,
         CASE WHEN (ux, uy) <= (vx, vy) THEN ux ELSE vx END AS ax, CASE WHEN (ux, uy) <= (vx, vy) THEN uy ELSE vy END AS ay,
         CASE WHEN (ux, uy) <= (vx, vy) THEN vx ELSE ux END AS bx, CASE WHEN (ux, uy) <= (vx, vy) THEN vy ELSE uy END AS by_
  FROM ends
), incident AS (
  SELECT region, ax AS x, ay AS y FROM edges
  UNION ALL
  SELECT region, bx, by_ FROM edges
)
SELECT region, x, y, count(*) AS degree FROM incident GROUP BY region, x, y HAVING count(*) = 1 OR count(*) > 2
