-- Current nodes that some current path or street way references.
WITH ways AS (
  SELECT id, node_ids, tags FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC) AS rn FROM osm_ways) WHERE rn = 1
), selected AS (
  SELECT node_ids FROM ways
  WHERE tags['highway'] IN ('footway', 'cycleway', 'path', 'pedestrian', 'service', 'steps', 'primary', 'secondary', 'tertiary', 'residential')
), refs AS (
  SELECT DISTINCT unnest(node_ids) AS id FROM selected
), nodes AS (
  SELECT id, lon, lat, tags, region FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC) AS rn FROM osm_nodes)
  WHERE rn = 1 AND visible
)
SELECT n.id, n.lon, n.lat, n.tags, n.region FROM nodes n WHERE n.id IN (SELECT id FROM refs)
