-- Current ways resolved into lon/lat lines; a way with missing nodes keeps a null line.
WITH ways AS (
  SELECT id, node_ids, tags, region FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC) AS rn FROM osm_ways) WHERE rn = 1
), nodes AS (
  SELECT id, lon, lat FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC) AS rn FROM osm_nodes)
  WHERE rn = 1 AND visible
), refs AS (
  SELECT w.id, r.pos, r.nid FROM ways w, unnest(w.node_ids) WITH ORDINALITY AS r(nid, pos)
), resolved AS (
  SELECT r.id, r.pos, n.lon, n.lat, n.id IS NULL AS missing FROM refs r LEFT JOIN nodes n ON n.id = r.nid
), agg AS (
  SELECT id, CAST(sum(CASE WHEN missing THEN 1 ELSE 0 END) AS INTEGER) AS missing_nodes,
         list({'x': lon, 'y': lat} ORDER BY pos) AS line
  FROM resolved GROUP BY id
)
SELECT w.id, CASE WHEN coalesce(a.missing_nodes, 0) = 0 THEN coalesce(a.line, []) END AS geometry, w.tags,
       coalesce(a.missing_nodes, 0) AS missing_nodes, w.region
FROM ways w LEFT JOIN agg a ON a.id = w.id
