-- Current OSM entities routed into named layers by tag rules, with the raw tags each layer keeps.
WITH ways AS (
  SELECT id, tags FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC) AS rn FROM osm_ways) WHERE rn = 1
), nodes AS (
  SELECT id, tags FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC) AS rn FROM osm_nodes)
  WHERE rn = 1 AND visible
), routed AS (
  SELECT 'sidewalks' AS layer_name, 'way' AS kind, id, tags FROM ways WHERE tags['highway'] = 'footway' AND tags['footway'] = 'sidewalk'
  UNION ALL
  SELECT 'crossings', 'way', id, tags FROM ways WHERE tags['highway'] = 'footway' AND tags['footway'] = 'crossing'
  UNION ALL
  SELECT 'footways', 'way', id, tags FROM ways
  WHERE tags['highway'] = 'footway' AND (tags['footway'] IS NULL OR tags['footway'] NOT IN ('sidewalk', 'crossing'))
  UNION ALL
  SELECT 'pedestrian_roads', 'way', id, tags FROM ways WHERE tags['highway'] = 'pedestrian'
  UNION ALL
  SELECT 'stairs', 'way', id, tags FROM ways WHERE tags['highway'] = 'steps'
  UNION ALL
  SELECT 'footyes', 'way', id, tags FROM ways
  WHERE tags['foot'] = 'yes' AND tags['highway'] IS NOT NULL AND tags['highway'] NOT IN ('footway', 'steps', 'pedestrian')
  UNION ALL
  SELECT 'streets', 'way', id, tags FROM ways
  WHERE tags['highway'] IN ('primary', 'secondary', 'tertiary', 'residential', 'service') AND (tags['foot'] IS NULL OR tags['foot'] <> 'yes')
  UNION ALL
  SELECT 'kerbs', 'node', id, tags FROM nodes WHERE tags IS NOT NULL AND map_contains(tags, 'kerb')
  UNION ALL
  SELECT 'elevators', 'node', id, tags FROM nodes WHERE tags['highway'] = 'elevator'
)
SELECT layer_name, kind, id,
       CASE WHEN layer_name IN ('sidewalks', 'footways', 'pedestrian_roads', 'footyes') THEN tags['surface'] END AS surface,
       CASE WHEN layer_name = 'crossings' THEN tags['crossing'] END AS crossing,
       CASE WHEN layer_name = 'kerbs' THEN tags['kerb'] END AS kerb,
       CASE WHEN layer_name = 'kerbs' THEN tags['tactile_paving'] END AS tactile_paving,
       CASE WHEN layer_name = 'elevators' THEN tags['opening_hours'] END AS opening_hours
FROM routed
