-- Rows read, valid and quarantined per landed table and region.
WITH lines AS (
  SELECT 'centerlines' AS table_name, region, geometry AS g FROM centerlines
  UNION ALL SELECT 'sidewalk_inventory', region, geometry FROM sidewalk_inventory
  UNION ALL SELECT 'elevator_paths', region, geometry FROM elevator_paths
), line_checks AS (
  SELECT table_name, region,
         coalesce(g IS NOT NULL AND len(g) >= 2
                  AND list_bool_and(list_transform(g, lambda p: p IS NOT NULL AND coalesce(isfinite(p.x), false) AND coalesce(isfinite(p.y), false))), false) AS ok
  FROM lines
), survey AS (
  SELECT 'survey_lines' AS table_name, region,
         coalesce(geometry IS NOT NULL AND len(geometry) >= 1
                  AND list_bool_and(list_transform(geometry, lambda l: l IS NOT NULL AND len(l) >= 2
                      AND list_bool_and(list_transform(l, lambda p: p IS NOT NULL AND coalesce(isfinite(p.x), false) AND coalesce(isfinite(p.y), false))))), false) AS ok
  FROM survey_lines
), points AS (
  SELECT 'curb_ramps' AS table_name, region,
         coalesce(geometry IS NOT NULL AND isfinite(geometry.x) AND isfinite(geometry.y) AND sw_compkey IS NOT NULL, false) AS ok
  FROM curb_ramps
  UNION ALL
  SELECT 'crosswalk_points', region,
         coalesce(geometry IS NOT NULL AND isfinite(geometry.x) AND isfinite(geometry.y), false)
  FROM crosswalk_points
), checks AS (
  SELECT * FROM line_checks UNION ALL SELECT * FROM survey UNION ALL SELECT * FROM points
)
SELECT table_name, region, count(*) AS n_read,
       count(*) FILTER (WHERE ok) AS n_valid, count(*) FILTER (WHERE NOT ok) AS n_quarantined
FROM checks GROUP BY table_name, region
