-- The fields of every record of every spreadsheet. The header is line 0.
WITH lines AS (
  SELECT file_path, modified_at, unnest(found) AS line, generate_subscripts(found, 1) - 1 AS line_no
  FROM (
    SELECT *, regexp_extract_all(
      regexp_replace(content, '^\x{FEFF}', ''), '(?:"[^"]*"|[^\r\n])+'
    ) AS found
    FROM csv_files
  )
), records AS (
  SELECT file_path, modified_at, line_no::INT AS line_no, [
    CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
    FOR f IN regexp_extract_all(',' || line, ',((?:"[^"]*")+|[^,]*)', 1)
  ] AS fields
  FROM lines
)
SELECT *, first(fields) OVER (PARTITION BY file_path ORDER BY line_no) AS header FROM records
