-- Every cell of every raster, zeros included.
-- with: rasters, class_pairs, matrix_cells
SELECT unit_id, edition, early_year, late_year, from_ord, to_ord, p.from_class, p.to_class,
       p.severity, coalesce(e4, 0) AS e4
FROM rasters
CROSS JOIN class_pairs p
LEFT JOIN matrix_cells USING (unit_id, edition, early_year, late_year, from_ord, to_ord)
