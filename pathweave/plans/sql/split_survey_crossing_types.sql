-- Surveyed crossing parts: marked and unmarked crossings and sidewalk links.
SELECT s.survey_id, CAST(g.pos - 1 AS INTEGER) AS part,
       CASE WHEN s.type IN ('M', 'UM') THEN 'crossing' ELSE 'link' END AS kind,
       CASE WHEN s.type = 'M' THEN true WHEN s.type = 'UM' THEN false END AS marked,
       g.line AS geometry, s.region
FROM survey_lines s, unnest(s.geometry) WITH ORDINALITY AS g(line, pos)
WHERE s.layer_name = 'crossings' AND s.type IN ('M', 'UM', 'C')
