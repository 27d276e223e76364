-- Inventory minus removed sidewalks, plus added ones keyed -1, -2, ... per region in edit order.
WITH removed AS (
  SELECT DISTINCT sidewalk_pkey FROM network_edits WHERE action = 'remove' AND sidewalk_pkey IS NOT NULL
), kept AS (
  SELECT compkey AS pkey, segkey AS streets_pkey, side,
         CASE
           WHEN surftype IN ('AC', 'AC/AC', 'AC/PCC', 'PVAS', 'ST') THEN 'asphalt'
           WHEN surftype IN ('PCC', 'PCC-PAD', 'PVCC') THEN 'concrete'
           WHEN surftype = 'BR' THEN 'paving_stones'
           WHEN surftype = 'GR' THEN 'gravel'
           WHEN surftype = 'UIMPRV' THEN 'unimproved'
         END AS surface,
         round_even(sw_width * CAST(0.0254 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS width,
         CAST(NULL AS DOUBLE) AS "offset", geometry, region, false AS from_edit
  FROM sidewalk_inventory
  WHERE compkey NOT IN (SELECT sidewalk_pkey FROM removed)
), added AS (
  SELECT -row_number() OVER (PARTITION BY region ORDER BY edit_id) AS pkey, street_pkey AS streets_pkey, side, surface,
         width, "offset", geometry, region, true AS from_edit
  FROM network_edits WHERE action = 'add'
)
SELECT * FROM kept
UNION ALL
SELECT * FROM added
