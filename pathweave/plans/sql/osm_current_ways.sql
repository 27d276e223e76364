-- Highest version of every way id.
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC) AS rn FROM osm_ways
)
SELECT id, version, ts, node_ids, tags, region FROM latest WHERE rn = 1
