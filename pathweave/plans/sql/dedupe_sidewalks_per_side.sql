-- On streets with more than two non-null geometries, the smallest objectid per non-null side.
WITH clean AS (
  SELECT objectid, compkey AS pkey, segkey AS streets_pkey,
         round_even(sw_width * CAST(0.0254 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS width,
         CASE
           WHEN surftype IN ('AC', 'AC/AC', 'AC/PCC', 'PVAS', 'ST') THEN 'asphalt'
           WHEN surftype IN ('PCC', 'PCC-PAD', 'PVCC') THEN 'concrete'
           WHEN surftype = 'BR' THEN 'paving_stones'
           WHEN surftype = 'GR' THEN 'gravel'
         END AS surface,
         side, geometry, region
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
)
SELECT objectid, pkey, streets_pkey, width, surface, side, geometry, region
FROM ranked
WHERE NOT (coalesce(is_crowded, false) AND side IS NOT NULL AND rn > 1)
