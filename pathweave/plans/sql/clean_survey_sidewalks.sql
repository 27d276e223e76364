-- Surveyed sidewalks exploded into single-part lines with mapped surface and metric width.
SELECT s.survey_id, CAST(g.pos - 1 AS INTEGER) AS part, s.streetname AS street_name, s.streetside AS side,
       CASE WHEN s.surfacetype IN ('ACP', 'ACP/PCC') THEN 'asphalt'
            WHEN s.surfacetype IN ('PC', 'PCC') THEN 'concrete'
            WHEN s.surfacetype = 'Wood' THEN 'wood' END AS surface,
       s.width * CAST(0.3048 AS DOUBLE) AS width, g.line AS geometry, s.region
FROM survey_lines s, unnest(s.geometry) WITH ORDINALITY AS g(line, pos)
WHERE s.layer_name = 'sidewalks'
