-- Ramps with a sidewalk key and finite coordinates.
SELECT objectid, sw_compkey AS sw_pkey, geometry, region
FROM curb_ramps
WHERE sw_compkey IS NOT NULL AND geometry IS NOT NULL
  AND coalesce(isfinite(geometry.x), false) AND coalesce(isfinite(geometry.y), false)
