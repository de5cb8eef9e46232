-- with: change_matrices
SELECT unit_id, early_year, late_year, row_label, col_label,
       early_year || '-' || late_year || '_2024ed-2022ed' AS sheet,
       round(n.acres - o.acres, 4) AS diff_acres,
       diff_acres / nullif(
         max(n.acres) FILTER (row_label = 'Increase' AND col_label = 'Decrease')
           OVER (PARTITION BY unit_id, early_year, late_year), 0) AS diff_ratio
FROM change_matrices n
JOIN change_matrices o USING (unit_id, early_year, late_year, row_label, col_label)
WHERE n.edition = '2024ed' AND o.edition = '2022ed'
