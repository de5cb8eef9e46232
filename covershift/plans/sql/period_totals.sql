-- with: class_and_total_pixels
SELECT unit_id, edition, early_year, late_year, land_cover,
       early_pixels / 4046.86e0 AS early_acres, late_pixels / 4046.86e0 AS late_acres
FROM class_and_total_pixels
