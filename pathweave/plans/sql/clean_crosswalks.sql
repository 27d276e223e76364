-- Crosswalk points with finite coordinates.
SELECT objectid, midblock_crosswalk AS midblock, segkey AS st_pkey, geometry, region
FROM crosswalk_points
WHERE geometry IS NOT NULL
  AND coalesce(isfinite(geometry.x), false) AND coalesce(isfinite(geometry.y), false)
