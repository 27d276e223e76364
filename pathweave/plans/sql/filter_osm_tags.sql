-- Current ways that are paths or streets (service ways are both) and current nodes that are kerbs.
WITH ways AS (
  SELECT id, tags FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC) AS rn FROM osm_ways) WHERE rn = 1
), nodes AS (
  SELECT id, tags FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC) AS rn FROM osm_nodes)
  WHERE rn = 1 AND visible
)
SELECT 'path' AS kind, id FROM ways WHERE tags['highway'] IN ('footway', 'cycleway', 'path', 'pedestrian', 'service', 'steps')
UNION ALL
SELECT 'street' AS kind, id FROM ways WHERE tags['highway'] IN ('primary', 'secondary', 'tertiary', 'residential', 'service')
UNION ALL
SELECT 'barrier' AS kind, id FROM nodes WHERE tags IS NOT NULL AND map_contains(tags, 'kerb')
