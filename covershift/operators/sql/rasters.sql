-- The rasters that have any row.
SELECT DISTINCT unit_id, edition, early_year, late_year FROM rat_rows
