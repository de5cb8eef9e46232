-- with: flagged_transitions, class_and_total_pixels
SELECT unit_id, edition, early_year, late_year, from_class, to_class, acres,
       early_pixels / 4046.86e0 AS total_acres, acres / total_acres AS area_share
FROM flagged_transitions JOIN class_and_total_pixels USING (unit_id, edition, early_year, late_year)
WHERE land_cover = 'Total Acres' AND severity = 'unlikely' AND area_share >= 0.00005e0
