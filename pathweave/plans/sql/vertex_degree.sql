-- Occurrences of every vertex (9-decimal key) over the lines of current path ways.
WITH ways AS (
  SELECT id, node_ids, tags FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC) AS rn FROM osm_ways) WHERE rn = 1
), paths AS (
  SELECT id, node_ids FROM ways WHERE tags['highway'] IN ('footway', 'cycleway', 'path', 'pedestrian', 'service', 'steps')
), nodes AS (
  SELECT id, lon, lat FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC) AS rn FROM osm_nodes)
  WHERE rn = 1 AND visible
), refs AS (
  SELECT p.id, r.nid FROM paths p, unnest(p.node_ids) AS r(nid)
), pts AS (
  SELECT r.id, n.lon, n.lat, n.id IS NULL AS missing FROM refs r LEFT JOIN nodes n ON n.id = r.nid
), complete AS (
  SELECT id FROM pts GROUP BY id HAVING NOT bool_or(missing)
)
SELECT round_even(lon * 1e9, 0) / 1e9 AS x, round_even(lat * 1e9, 0) / 1e9 AS y, count(*) AS degree
FROM pts JOIN complete USING (id)
GROUP BY 1, 2
