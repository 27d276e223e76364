-- Current nodes inside each region's south-west quarter box, and the ways touching them cut to their inside nodes.
WITH ways AS (
  SELECT id, node_ids FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC) AS rn FROM osm_ways) WHERE rn = 1
), nodes AS (
  SELECT id, lon, lat, region FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC) AS rn FROM osm_nodes)
  WHERE rn = 1 AND visible
), box AS (
  SELECT region, min(lon) AS x0, min(lat) AS y0, (min(lon) + max(lon)) / 2 AS x1, (min(lat) + max(lat)) / 2 AS y1
  FROM nodes GROUP BY region
), inside AS (
  SELECT n.id FROM nodes n JOIN box b ON b.region = n.region
  WHERE n.lon >= b.x0 AND n.lon <= b.x1 AND n.lat >= b.y0 AND n.lat <= b.y1
), refs AS (
  SELECT w.id, r.nid, r.pos FROM ways w, unnest(w.node_ids) WITH ORDINALITY AS r(nid, pos)
), kept AS (
  SELECT r.id, list(r.nid ORDER BY r.pos) AS node_ids FROM refs r JOIN inside i ON i.id = r.nid GROUP BY r.id
)
SELECT 'node' AS kind, id, CAST(NULL AS BIGINT[]) AS node_ids FROM inside
UNION ALL
SELECT 'way' AS kind, id, node_ids FROM kept
