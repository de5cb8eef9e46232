-- The five sheets of every county that can be reviewed from its files.
-- with: county_outcomes, dbase_records, code_pairs, matrix_layout
WITH files AS (
  SELECT e.* FROM expected_rasters e JOIN county_outcomes USING (unit_id)
  WHERE status = 'done' AND file_path IN (SELECT file_path FROM dbase_records WHERE NOT deleted)
), sums AS (
  SELECT file_path, code, sum(pixel_count) AS pixels
  FROM dbase_records SEMI JOIN files USING (file_path) WHERE NOT deleted GROUP BY ALL
), cells AS (
  SELECT file_path, from_ord, to_ord, round(avg(pixels / 4046.86e0) * 1e4)::BIGINT AS e4
  FROM sums JOIN code_pairs USING (code) WHERE from_ord <> to_ord GROUP BY ALL
), matrices AS (
  SELECT unit_id, edition, early_year || '-' || late_year AS period, row_label, col_label,
         sum(sign * coalesce(e4, 0))::BIGINT AS e4
  FROM files CROSS JOIN matrix_layout LEFT JOIN cells USING (file_path, from_ord, to_ord)
  GROUP BY ALL
), dates AS (
  SELECT unit_id, file_path, is_late,
         format('{}_{:02d}{:02d}_{}', if(is_late, late_year, early_year), early_year % 100,
                late_year % 100, edition) AS col_label
  FROM files, (VALUES (false), (true)) AS sides(is_late)
), covers AS (
  SELECT unit_id, col_label,
         unnest([if(is_late, end_class, early_class), 'Total Acres']) AS row_label, pixels
  FROM dates JOIN sums USING (file_path) JOIN split_lookup USING (code)
)
SELECT unit_id, period || '-' || edition AS sheet, row_label, col_label, e4 / 1e4 AS amount,
       CASE WHEN e4 > 0 THEN severity END AS severity
FROM matrices LEFT JOIN class_pairs ON from_class = row_label AND to_class = col_label
UNION ALL
SELECT unit_id, period || '_2024ed-2022ed', row_label, col_label,
       (n.e4 - o.e4) / nullif(
         max(n.e4) FILTER (row_label = 'Increase' AND col_label = 'Decrease')
           OVER (PARTITION BY unit_id), 0),
       NULL
FROM matrices n JOIN matrices o USING (unit_id, period, row_label, col_label)
WHERE n.edition = '2024ed' AND o.edition = '2022ed'
UNION ALL
SELECT unit_id, 'LC_Totals', row_label, col_label, coalesce(sum(pixels), 0) / 4046.86e0, NULL
FROM dates
JOIN (SELECT unit_id, row_label FROM covers UNION SELECT unit_id, 'Total Acres' FROM files)
  USING (unit_id)
LEFT JOIN covers USING (unit_id, col_label, row_label)
GROUP BY unit_id, row_label, col_label
