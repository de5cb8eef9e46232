-- with: dated_pixels, shared_periods
SELECT unit_id, early_year, late_year, map_year, land_cover, old / 4046.86e0 AS old_acres,
       new / 4046.86e0 AS new_acres, (new - old) / 4046.86e0 AS shift_acres,
       shift_acres / nullif(old_acres, 0) AS shift_ratio
FROM (
  SELECT unit_id, early_year, late_year, map_year, land_cover,
         coalesce(sum(pixels) FILTER (edition = '2022ed'), 0) AS old,
         coalesce(sum(pixels) FILTER (edition = '2024ed'), 0) AS new
  FROM dated_pixels JOIN shared_periods USING (unit_id, early_year, late_year)
  GROUP BY ALL
)
WHERE old + new > 0
