-- with: matrix_cells
SELECT unit_id, edition, early_year, late_year, from_class, to_class, e4 / 1e4 AS acres, severity
FROM matrix_cells WHERE e4 > 0
