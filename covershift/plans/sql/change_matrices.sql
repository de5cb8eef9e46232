-- with: dense_cells, matrix_layout
SELECT unit_id, edition, early_year, late_year, row_label, col_label, row_ord, col_ord,
       sum(sign * e4) / 1e4 AS acres,
       max(severity) FILTER (e4 > 0 AND row_ord = from_ord AND col_ord = to_ord) AS severity
FROM dense_cells JOIN matrix_layout USING (from_ord, to_ord)
GROUP BY ALL
