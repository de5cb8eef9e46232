-- with: class_pixels
SELECT unit_id, edition, early_year, late_year, land_cover, late_pixels AS pixels,
       late_pixels / 4046.86e0 AS acres
FROM class_pixels WHERE late_pixels IS NOT NULL
