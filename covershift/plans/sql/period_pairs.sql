-- with: expected_rasters
SELECT unit_id, edition, early_year, late_year FROM expected_rasters
