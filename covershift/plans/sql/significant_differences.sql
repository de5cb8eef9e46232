-- with: edition_cells
SELECT unit_id, early_year, late_year, from_class, to_class, new_e4 / 1e4 AS new_acres,
       old_e4 / 1e4 AS old_acres, diff_ratio,
       row_number() OVER (
         PARTITION BY unit_id, early_year, late_year
         ORDER BY abs(new_e4 - old_e4) DESC, from_ord, to_ord)::INT AS rank_no
FROM edition_cells WHERE abs(diff_ratio) >= 0.05e0
