-- with: rasters, class_pixels
SELECT a.unit_id, a.edition, a.early_year, a.late_year AS middle_year, b.late_year, land_cover,
       coalesce(max(late_pixels) FILTER (c.late_year = a.late_year), 0) AS ending_pixels,
       coalesce(max(early_pixels) FILTER (c.late_year = b.late_year), 0) AS starting_pixels,
       (starting_pixels - ending_pixels) / 4046.86e0 AS gap_acres,
       100 * abs(starting_pixels - ending_pixels) <= greatest(starting_pixels, ending_pixels)
         AS consistent
FROM rasters a
JOIN rasters b ON b.unit_id = a.unit_id AND b.edition = a.edition AND b.early_year = a.late_year
JOIN class_pixels c ON c.unit_id = a.unit_id AND c.edition = a.edition
WHERE (c.early_year = a.early_year AND c.late_year = a.late_year AND late_pixels IS NOT NULL)
   OR (c.early_year = b.early_year AND c.late_year = b.late_year AND early_pixels IS NOT NULL)
GROUP BY a.unit_id, a.edition, a.early_year, a.late_year, b.late_year, land_cover
