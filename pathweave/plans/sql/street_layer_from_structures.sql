-- Name layer overridden by structure codes: bridge-like (2) wins over tunnel-like (0).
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
)
SELECT n.objectid, n.compkey,
       CAST(CASE WHEN coalesce(c.bridge, false) THEN 1 WHEN coalesce(c.tunnel, false) THEN -1 ELSE n.layer END AS INTEGER) AS layer
FROM named n LEFT JOIN codes c ON n.compkey = c.compkey
