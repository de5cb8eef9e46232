-- with: dbase_records
SELECT file_path, status, n_bytes,
       CASE status WHEN 'ok' THEN count(*) FILTER (NOT deleted) END AS n_live,
       CASE status WHEN 'ok' THEN count(*) FILTER (deleted) END AS n_deleted
FROM dbase_files LEFT JOIN dbase_records USING (file_path)
GROUP BY file_path, status, n_bytes
