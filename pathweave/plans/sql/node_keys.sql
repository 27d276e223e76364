-- Integer node keys (coordinates x 1e6, half-even) of every clean street vertex.
WITH codes AS (
  SELECT compkey, bool_or(coalesce(segment_type IN (3, 5, 6, 7, 8), false)) AS excluded
  FROM street_structures GROUP BY compkey
), streets AS (
  SELECT c.objectid, c.geometry FROM centerlines c LEFT JOIN codes k ON k.compkey = c.compkey
  WHERE NOT coalesce(k.excluded, false)
    AND (c.streettype IS NULL OR c.streettype <> 'Alley')
    AND NOT coalesce(contains(c.stname_ord, ' TRL ') OR suffix(c.stname_ord, ' TRL'), false)
)
SELECT s.objectid, CAST(v.pos - 1 AS INTEGER) AS vertex,
       CASE WHEN isfinite(v.p.x) THEN CAST(round_even(v.p.x * 1e6, 0) AS BIGINT) END AS kx,
       CASE WHEN isfinite(v.p.y) THEN CAST(round_even(v.p.y * 1e6, 0) AS BIGINT) END AS ky
FROM streets s, unnest(s.geometry) WITH ORDINALITY AS v(p, pos)
