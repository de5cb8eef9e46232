-- with: audit_rat_files, code_pairs
WITH cells AS (
  SELECT file_path, from_ord, to_ord, severity, round(avg(pixels / 4046.86e0) * 1e4) AS e4
  FROM (
    SELECT file_path, code, sum(pixel_count) AS pixels
    FROM dbase_records WHERE NOT deleted GROUP BY ALL
  )
  JOIN code_pairs USING (code)
  WHERE from_ord <> to_ord
  GROUP BY ALL
)
SELECT file_path, unit_id, edition, early_year, late_year, n_live AS n_records,
       coalesce(sum(e4), 0) / 1e4 AS change_acres,
       count(*) FILTER (e4 > 0 AND severity = 'invalid') AS n_invalid,
       count(*) FILTER (e4 > 0 AND severity = 'unlikely') AS n_unlikely
FROM dbase_files JOIN audit_rat_files USING (file_path, status) LEFT JOIN cells USING (file_path)
WHERE status = 'ok'
GROUP BY ALL
