-- with: expected_rasters
SELECT tile_id, unit_id, edition, early_year, late_year,
       CASE WHEN pixels IS NULL THEN 'missing'
            WHEN tile_x IS NULL THEN 'unexpected'
            WHEN area_m2 IS NULL THEN 'no_area'
            WHEN pixels < 0.99 * area_m2 THEN 'short'
            WHEN pixels > 1.01 * area_m2 THEN 'excess' END AS problem,
       pixels, area_m2
FROM (SELECT * FROM map_tiles JOIN expected_rasters USING (unit_id))
FULL JOIN (
  SELECT tile_id, unit_id, edition, early_year, late_year,
         sum(coalesce(pixel_count, 0))::BIGINT AS pixels
  FROM rat_rows GROUP BY ALL
) USING (tile_id, unit_id, edition, early_year, late_year)
WHERE problem IS NOT NULL
