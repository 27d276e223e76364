-- Sidewalk rows with metric width and mapped surface; unimproved ones dropped.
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
