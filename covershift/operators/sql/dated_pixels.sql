-- One row per raster, class and date, with the title of that date.
-- with: class_and_total_pixels
SELECT *, format('{}_{:02d}{:02d}_{}', map_year, early_year % 100, late_year % 100, edition) AS label
FROM (
  SELECT unit_id, edition, early_year, late_year, land_cover,
         unnest([early_year, late_year]) AS map_year, unnest([early_pixels, late_pixels]) AS pixels
  FROM class_and_total_pixels
)
