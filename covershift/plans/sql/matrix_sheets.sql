-- SQL has to spell out its columns, so this holds for one class list only.
-- with: change_matrices
SELECT unit_id, sheet, row_label, row_ord,
       a[1] AS owat, a[2] AS mrsh, a[3] AS wood, a[4] AS scrb, a[5] AS gras, a[6] AS bare,
       a[7] AS bldg, a[8] AS lots, a[9] AS strt, a[10] AS tbld, a[11] AS tlot, a[12] AS tstr,
       a[13] AS rstr, a[14] AS decrease
FROM (
  SELECT unit_id, early_year || '-' || late_year || '-' || edition AS sheet, row_label, row_ord,
         list(acres ORDER BY col_ord) AS a
  FROM change_matrices GROUP BY ALL
)
