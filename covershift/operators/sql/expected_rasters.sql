-- The rasters that the mapped years call for, with the paths of their attribute tables.
SELECT *, edition || '/' || unit_id || '/input/' || unit_id || '_landcoverchange_' || early_year
          || CASE edition WHEN '2022ed' THEN late_year || '_v2' ELSE '_' || late_year END
          || '.tif.vat.dbf' AS file_path
FROM (
  SELECT unit_id, '2022ed' AS edition, t1 AS early_year, t2 AS late_year FROM mapped_years
  UNION SELECT unit_id, '2024ed', t1, t2 FROM mapped_years
  UNION SELECT unit_id, '2024ed', t2, t3 FROM mapped_years
)
WHERE early_year IS NOT NULL AND late_year IS NOT NULL
