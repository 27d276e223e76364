-- Great-circle length in meters (radius 6,371,000, atan2 form) of every fully resolved current way.
WITH ways AS (
  SELECT id, node_ids FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC) AS rn FROM osm_ways) WHERE rn = 1
), nodes AS (
  SELECT id, lon, lat FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC) AS rn FROM osm_nodes)
  WHERE rn = 1 AND visible
), refs AS (
  SELECT w.id, r.pos, r.nid FROM ways w, unnest(w.node_ids) WITH ORDINALITY AS r(nid, pos)
), pts AS (
  SELECT r.id, r.pos, n.lon, n.lat, n.id IS NULL AS missing FROM refs r LEFT JOIN nodes n ON n.id = r.nid
), complete AS (
  SELECT id FROM pts GROUP BY id HAVING NOT bool_or(missing)
), seg AS (
  SELECT p.id, lead(p.pos) OVER w AS next_pos, radians(p.lat) AS la1, radians(lead(p.lat) OVER w) AS la2,
         radians(lead(p.lon) OVER w) - radians(p.lon) AS dlon
  FROM pts p JOIN complete c ON c.id = p.id
  WINDOW w AS (PARTITION BY p.id ORDER BY p.pos)
), h AS (
  SELECT id, pow(sin((la2 - la1) / 2), 2) + cos(la1) * cos(la2) * pow(sin(dlon / 2), 2) AS a FROM seg WHERE next_pos IS NOT NULL
)
-- A segment touching a vertex without coordinates has no length, so neither has its line.
SELECT c.id,
       CASE WHEN bool_or(h.id IS NOT NULL AND h.a IS NULL) THEN NULL
            ELSE round_even(coalesce(sum(6371000 * 2 * atan2(sqrt(h.a), sqrt(1 - h.a))), 0) * 10, 0) / 10 END AS length
FROM complete c LEFT JOIN h ON h.id = c.id GROUP BY c.id
