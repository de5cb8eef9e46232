-- with: ingest_rat_files, code_pairs, matrix_layout
WITH sums AS (
  SELECT unit_id, edition, early_year, late_year, code, sum(pixel_count) AS pixels
  FROM ingest_rat_files GROUP BY ALL
), delivered AS (
  SELECT unit_id, edition, early_year, late_year,
         sum(pixels) FILTER (label IS NOT NULL) / 4046.86e0 AS total_acres,
         lag(edition) OVER (PARTITION BY unit_id, early_year, late_year ORDER BY edition) AS older
  FROM sums LEFT JOIN change_lookup USING (code)
  GROUP BY unit_id, edition, early_year, late_year
), cells AS (
  SELECT unit_id, edition, early_year, late_year, from_ord, to_ord,
         round(sum(pixels) / 4046.86e0 * 1e4)::BIGINT AS e4
  FROM sums JOIN code_pairs USING (code) WHERE from_ord <> to_ord GROUP BY ALL
), matrices AS (
  SELECT unit_id, edition, older, early_year || '-' || late_year AS period, total_acres, row_label,
         col_label, sum(sign * coalesce(e4, 0))::BIGINT AS e4
  FROM delivered CROSS JOIN matrix_layout
  LEFT JOIN cells USING (unit_id, edition, early_year, late_year, from_ord, to_ord)
  GROUP BY ALL
), differences AS (
  SELECT n.unit_id, n.period || '_' || n.edition || '-' || n.older AS sheet, row_label, col_label,
         (n.e4 - o.e4) / nullif(
           max(n.e4) FILTER (row_label = 'Increase' AND col_label = 'Decrease')
             OVER (PARTITION BY n.unit_id, n.period, n.edition), 0) AS amount
  FROM matrices n JOIN matrices o USING (unit_id, period, row_label, col_label)
  WHERE n.older = o.edition
), dates AS (
  SELECT unit_id, edition, early_year, late_year, is_late,
         format('{}_{:02d}{:02d}_{}', if(is_late, late_year, early_year), early_year % 100,
                late_year % 100, edition) AS col_label
  FROM delivered, (VALUES (false), (true)) AS sides(is_late)
), covers AS (
  SELECT unit_id, col_label,
         unnest([if(is_late, end_class, early_class), 'Total Acres']) AS row_label, pixels
  FROM dates JOIN sums USING (unit_id, edition, early_year, late_year) JOIN split_lookup USING (code)
)
SELECT unit_id, period || '-' || edition AS sheet, row_label, col_label, e4 / 1e4 AS amount,
       CASE WHEN e4 > 0 THEN p.severity END AS severity,
       CASE WHEN e4 > 0 AND p.severity = 'invalid' THEN 'fix'
            WHEN e4 > 0 AND p.severity = 'unlikely' AND e4 / 1e4 / total_acres >= 0.0001
            THEN 'inspect' END AS finding
FROM matrices LEFT JOIN class_pairs p ON from_class = row_label AND to_class = col_label
UNION ALL
SELECT d.*, NULL, CASE WHEN from_class IS NOT NULL AND abs(amount) >= 0.02 THEN 'differs' END
FROM differences d LEFT JOIN class_pairs ON from_class = row_label AND to_class = col_label
UNION ALL
SELECT unit_id, 'LC_Totals', row_label, col_label, coalesce(sum(pixels), 0) / 4046.86e0, NULL, NULL
FROM (SELECT DISTINCT unit_id, col_label FROM dates)
JOIN (SELECT unit_id, row_label FROM covers UNION SELECT unit_id, 'Total Acres' FROM delivered)
  USING (unit_id)
LEFT JOIN covers USING (unit_id, col_label, row_label)
GROUP BY unit_id, row_label, col_label
