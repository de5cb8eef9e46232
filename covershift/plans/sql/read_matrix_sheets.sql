-- with: change_matrices
SELECT unit_id, edition, early_year, late_year, row_label, col_label, acres FROM change_matrices
