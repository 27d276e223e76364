-- Path tags of current path ways rewritten into typed, whitelisted columns.
WITH ways AS (
  SELECT id, tags FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC) AS rn FROM osm_ways) WHERE rn = 1
), paths AS (
  SELECT id, tags FROM ways WHERE tags['highway'] IN ('footway', 'cycleway', 'path', 'pedestrian', 'service', 'steps')
)
SELECT id,
       CASE WHEN tags['highway'] IN ('cycleway', 'footway', 'path', 'pedestrian', 'service', 'steps') THEN tags['highway'] END AS subclass,
       CASE WHEN tags['footway'] IN ('sidewalk', 'crossing') THEN tags['footway'] END AS footway,
       CASE WHEN tags['crossing'] IN ('uncontrolled', 'zebra', 'marked') THEN 'marked'
            WHEN tags['crossing'] = 'unmarked' THEN 'unmarked' END AS crossing,
       CAST(CASE WHEN tags['foot'] = 'yes' THEN 1 WHEN tags['foot'] = 'no' THEN 0 END AS INTEGER) AS foot,
       CAST(CASE WHEN tags['indoor'] = 'yes' THEN 1 END AS INTEGER) AS indoor,
       CASE WHEN tags['surface'] IN ('asphalt', 'concrete', 'gravel', 'grass', 'paved', 'paving_stones', 'unpaved') THEN tags['surface'] END AS surface,
       CAST(CASE WHEN regexp_full_match(tags['layer'], '-?[0-9]+') AND TRY_CAST(tags['layer'] AS BIGINT) BETWEEN -5 AND 5
                 THEN TRY_CAST(tags['layer'] AS BIGINT) END AS INTEGER) AS layer,
       CASE WHEN tags['service'] IN ('alley', 'crossover', 'driveway', 'parking_aisle', 'siding', 'spur', 'yard') THEN tags['service'] END AS service,
       CASE WHEN tags['bridge'] IS NOT NULL AND tags['bridge'] <> 'no' THEN 'bridge'
            WHEN tags['tunnel'] IS NOT NULL AND tags['tunnel'] <> 'no' THEN 'tunnel'
            WHEN tags['ford'] IS NOT NULL AND tags['ford'] <> 'no' THEN 'ford' END AS brunnel
FROM paths
