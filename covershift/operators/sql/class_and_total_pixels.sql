-- The pixels of each class, and of all classes together, at both dates of each raster.
-- with: rasters, class_pixels
SELECT unit_id, edition, early_year, late_year, land_cover,
       coalesce(early_pixels, 0) AS early_pixels, coalesce(late_pixels, 0) AS late_pixels
FROM class_pixels
UNION ALL
SELECT unit_id, edition, early_year, late_year, 'Total Acres',
       coalesce(sum(early_pixels), 0)::BIGINT, coalesce(sum(late_pixels), 0)::BIGINT
FROM rasters LEFT JOIN class_pixels USING (unit_id, edition, early_year, late_year)
GROUP BY ALL
