-- Street layer after name rules, structure codes and the latest manual layer edit per street.
WITH named AS (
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
         bool_or(coalesce(structure_type = 2, false)) AS bridge
  FROM street_structures GROUP BY compkey
), edits AS (
  SELECT street_pkey, layer FROM (
    SELECT street_pkey, layer, row_number() OVER (PARTITION BY street_pkey ORDER BY edit_id DESC) AS rn
    FROM network_edits WHERE action = 'set_layer' AND layer IS NOT NULL AND street_pkey IS NOT NULL
  ) WHERE rn = 1
)
SELECT n.objectid, n.compkey,
       CAST(coalesce(e.layer, CASE WHEN coalesce(c.bridge, false) THEN 1 WHEN coalesce(c.tunnel, false) THEN -1 ELSE n.layer END) AS INTEGER) AS layer,
       e.layer IS NOT NULL AS edited
FROM named n LEFT JOIN codes c ON n.compkey = c.compkey LEFT JOIN edits e ON e.street_pkey = n.compkey
