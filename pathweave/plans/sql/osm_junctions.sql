-- Current nodes met by 1 or more than 2 segments of current street ways.
WITH ways AS (
  SELECT id, node_ids, tags FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC) AS rn FROM osm_ways) WHERE rn = 1
), streets AS (
  SELECT id, node_ids FROM ways WHERE tags['highway'] IN ('primary', 'secondary', 'tertiary', 'residential', 'service')
), refs AS (
  SELECT s.id, r.nid, r.pos FROM streets s, unnest(s.node_ids) WITH ORDINALITY AS r(nid, pos)
), segs AS (
  SELECT a.nid AS a, b.nid AS b FROM refs a JOIN refs b ON a.id = b.id AND b.pos = a.pos + 1 WHERE a.nid <> b.nid
), degree AS (
  SELECT id, count(*) AS degree FROM (SELECT a AS id FROM segs UNION ALL SELECT b FROM segs) GROUP BY id
), nodes AS (
  SELECT id, lon, lat FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC) AS rn FROM osm_nodes)
  WHERE rn = 1 AND visible
)
SELECT n.id, n.lon, n.lat, d.degree FROM degree d JOIN nodes n ON n.id = d.id WHERE d.degree = 1 OR d.degree > 2
