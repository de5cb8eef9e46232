-- with: classified_rows
SELECT DISTINCT tile_id, unit_id, edition, early_year, late_year, code, pixel_count, made_at,
       from_class, to_class, pixel_count / 4046.86e0 AS acres
FROM classified_rows WHERE severity = 'invalid' AND pixel_count > 0
