-- with: class_pixels
SELECT unit_id, edition, early_year, late_year, land_cover, early_pixels AS pixels,
       early_pixels / 4046.86e0 AS acres
FROM class_pixels WHERE early_pixels IS NOT NULL
