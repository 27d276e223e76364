-- Every coordinate of the surveyed lines rounded half-even to 8 decimals.
SELECT survey_id,
       list_transform(geometry, lambda l: list_transform(l, lambda p:
         CASE WHEN p IS NULL THEN NULL
              ELSE {'x': round_even(p.x * 1e8, 0) / 1e8, 'y': round_even(p.y * 1e8, 0) / 1e8} END)) AS geometry
FROM survey_lines
