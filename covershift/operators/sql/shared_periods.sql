-- The periods that both editions have.
-- with: rasters
SELECT unit_id, early_year, late_year FROM rasters WHERE edition = '2024ed'
INTERSECT
SELECT unit_id, early_year, late_year FROM rasters WHERE edition = '2022ed'
