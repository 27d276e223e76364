-- Tags of current ways restricted to the keys the path layer uses.
WITH ways AS (
  SELECT id, tags FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC) AS rn FROM osm_ways) WHERE rn = 1
)
SELECT id,
       CASE WHEN tags IS NULL THEN NULL ELSE map_from_entries(list_filter(map_entries(tags), lambda e: e.key IN (
         'bridge', 'crossing', 'foot', 'footway', 'ford', 'highway', 'indoor', 'layer', 'service', 'subclass', 'surface', 'tunnel'))) END AS tags
FROM ways
