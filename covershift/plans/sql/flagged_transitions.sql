-- with: matrix_cells
SELECT unit_id, edition, early_year, late_year, from_class, to_class, e4 / 1e4 AS acres,
       severity, color_hex
FROM matrix_cells WHERE e4 > 0 AND severity IS NOT NULL
