-- Highest version of every node id; deleted nodes give no row.
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC) AS rn FROM osm_nodes
)
SELECT id, version, ts, lon, lat, tags, region FROM latest WHERE rn = 1 AND visible
