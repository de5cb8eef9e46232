-- The pixels of each class at both dates of each raster; null where it does not occur.
-- with: split_lookup
SELECT unit_id, edition, early_year, late_year, land_cover, early_pixels, late_pixels
FROM (
  SELECT unit_id, edition, early_year, late_year, early_class AS land_cover,
         sum(coalesce(pixel_count, 0))::BIGINT AS early_pixels
  FROM rat_rows JOIN split_lookup USING (code) GROUP BY ALL
)
FULL JOIN (
  SELECT unit_id, edition, early_year, late_year, end_class AS land_cover,
         sum(coalesce(pixel_count, 0))::BIGINT AS late_pixels
  FROM rat_rows JOIN split_lookup USING (code) GROUP BY ALL
) USING (unit_id, edition, early_year, late_year, land_cover)
