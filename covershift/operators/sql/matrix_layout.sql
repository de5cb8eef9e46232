-- The matrix positions that each cell adds to, or with sign -1 takes from.
-- with: class_pairs
SELECT from_ord, to_ord, unnest([
  {row_label: from_class, col_label: to_class, row_ord: from_ord, col_ord: to_ord, sign: 1},
  {row_label: from_class, col_label: 'Decrease', row_ord: from_ord, col_ord: n + 1, sign: 1},
  {row_label: 'Increase', col_label: to_class, row_ord: n + 1, col_ord: to_ord, sign: 1},
  {row_label: 'Increase', col_label: 'Decrease', row_ord: n + 1, col_ord: n + 1, sign: 1},
  {row_label: 'Decrease', col_label: from_class, row_ord: n + 2, col_ord: from_ord, sign: 1},
  {row_label: 'Net Change', col_label: to_class, row_ord: n + 3, col_ord: to_ord, sign: 1},
  {row_label: 'Net Change', col_label: from_class, row_ord: n + 3, col_ord: from_ord, sign: -1}
], recursive := true)
FROM class_pairs, (SELECT count(*)::INT AS n FROM cover_classes)
