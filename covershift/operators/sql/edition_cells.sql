-- Both editions' cells between different classes, for the periods that they share.
-- with: dense_cells
SELECT unit_id, early_year, late_year, from_ord, to_ord, n.from_class, n.to_class, n.severity,
       n.e4 AS new_e4, o.e4 AS old_e4,
       (n.e4 - o.e4) / nullif(sum(n.e4) OVER (PARTITION BY unit_id, early_year, late_year), 0)
         AS diff_ratio
FROM dense_cells n JOIN dense_cells o USING (unit_id, early_year, late_year, from_ord, to_ord)
WHERE n.edition = '2024ed' AND o.edition = '2022ed' AND from_ord <> to_ord
