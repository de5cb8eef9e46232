-- with: expected_rasters
WITH strays AS (
  SELECT file_path FROM rat_files ANTI JOIN expected_rasters USING (file_path)
  WHERE ends_with(file_path, '.tif.vat.dbf')
)
SELECT e.*,
       CASE WHEN content IS NULL THEN 'missing'
            WHEN octet_length(content) = 0 THEN 'empty'
            ELSE 'present' END AS status,
       CASE WHEN content IS NULL THEN (
         SELECT min(s.file_path) FROM strays s
         WHERE starts_with(s.file_path, e.edition || '/' || e.unit_id || '/input/')
       ) END AS stray_path
FROM expected_rasters e LEFT JOIN rat_files USING (file_path)
