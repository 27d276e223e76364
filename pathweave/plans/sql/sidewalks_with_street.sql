-- Deduplicated sidewalks whose street exists, with the name and layer of its first street row.
WITH clean AS (
  SELECT objectid, compkey AS pkey, segkey AS streets_pkey, side, geometry, region
  FROM sidewalk_inventory
  WHERE surftype IS DISTINCT FROM 'UIMPRV'
), crowded AS (
  SELECT streets_pkey FROM clean
  WHERE streets_pkey IS NOT NULL AND geometry IS NOT NULL
  GROUP BY streets_pkey HAVING count(*) > 2
), ranked AS (
  SELECT c.*, row_number() OVER (PARTITION BY streets_pkey, side ORDER BY objectid) AS rn,
         streets_pkey IN (SELECT streets_pkey FROM crowded) AS is_crowded
  FROM clean c
), deduped AS (
  SELECT * FROM ranked WHERE NOT (coalesce(is_crowded, false) AND side IS NOT NULL AND rn > 1)
), named AS (
  SELECT objectid, compkey,
         CASE
           WHEN stname_ord IS NULL THEN 0
           WHEN contains(stname_ord, 'TUNNEL') THEN -1
           WHEN contains(stname_ord, ' BR ') OR contains(stname_ord, ' VI ') OR contains(stname_ord, ' RP ')
             OR suffix(stname_ord, ' BR') OR suffix(stname_ord, ' VI') OR suffix(stname_ord, ' RP') THEN 1
           ELSE 0
         END AS layer
  FROM centerlines
), codes AS (
  SELECT compkey,
         bool_or(coalesce(structure_type = 0, false)) AS tunnel,
         bool_or(coalesce(structure_type = 2, false)) AS bridge,
         bool_or(coalesce(segment_type IN (3, 5, 6, 7, 8), false)) AS excluded
  FROM street_structures GROUP BY compkey
), streets AS (
  SELECT c.objectid, c.compkey AS pkey, c.stname_ord AS name,
         CAST(CASE WHEN coalesce(k.bridge, false) THEN 1 WHEN coalesce(k.tunnel, false) THEN -1 ELSE n.layer END AS INTEGER) AS layer,
         row_number() OVER (PARTITION BY c.compkey ORDER BY c.objectid) AS rn
  FROM centerlines c JOIN named n ON n.objectid = c.objectid LEFT JOIN codes k ON k.compkey = c.compkey
  WHERE NOT coalesce(k.excluded, false)
    AND (c.streettype IS NULL OR c.streettype <> 'Alley')
    AND NOT coalesce(contains(c.stname_ord, ' TRL ') OR suffix(c.stname_ord, ' TRL'), false)
)
SELECT d.objectid, d.pkey, d.streets_pkey, s.name AS street_name, s.layer AS street_layer, d.region
FROM deduped d JOIN streets s ON s.pkey = d.streets_pkey AND s.rn = 1
