-- Elevator and indoor paths marked for use.
SELECT path_id, highway, name, opening_ho AS opening_hours, level, CAST(0 AS INTEGER) AS layer,
       CAST(CASE WHEN highway = 'corridor' THEN 1 ELSE 0 END AS INTEGER) AS indoor,
       bld_name AS via, wheelchair, location, geometry, region
FROM elevator_paths
WHERE keep = 1
