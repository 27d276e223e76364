-- Kerb nodes with whitelisted kerb type and tactile paving flag.
WITH nodes AS (
  SELECT id, lon, lat, tags FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC) AS rn FROM osm_nodes)
  WHERE rn = 1 AND visible
)
SELECT id, lon, lat,
       CASE WHEN tags['kerb'] IN ('flush', 'lowered', 'raised', 'rolled') THEN tags['kerb'] END AS kerb,
       CAST(CASE WHEN tags['tactile_paving'] = 'yes' THEN 1 WHEN tags['tactile_paving'] = 'no' THEN 0 END AS INTEGER) AS tactile_paving
FROM nodes WHERE tags IS NOT NULL AND map_contains(tags, 'kerb')
