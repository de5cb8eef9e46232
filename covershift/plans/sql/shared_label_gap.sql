-- with: matrix_cells
SELECT unit_id, edition, early_year, late_year, from_class, to_class, n_codes,
       pixels / 4046.86e0 AS sum_acres, sum_acres / n_codes AS mean_acres,
       sum_acres - mean_acres AS gap_acres
FROM matrix_cells WHERE n_codes >= 2
