-- with: dense_cells
SELECT unit_id, edition, early_year, late_year, from_class AS row_label, to_class AS col_label,
       from_ord AS row_ord, to_ord AS col_ord, e4 / 1e4 AS acres
FROM dense_cells
