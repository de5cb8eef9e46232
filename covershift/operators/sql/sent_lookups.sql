-- The typed records of the code lookups that were sent in.
-- with: csv_records
WITH records AS (
  SELECT file_path, line_no, nullif(fields[list_position(header, 'class')], '') AS label,
         try_cast(trim(fields[list_position(header, 'value')]) AS DECIMAL(38, 15)) AS number,
         CASE WHEN number = floor(number) THEN try_cast(number AS BIGINT) END AS code
  FROM csv_records
  WHERE starts_with(file_path, 'lookups/') AND line_no > 0 AND header @> ['value', 'class']
)
SELECT file_path, line_no, code, label,
       CASE WHEN code IS NULL THEN 'bad_code'
            WHEN row_number() OVER (PARTITION BY file_path, code ORDER BY line_no) > 1
              THEN 'repeated_code'
            ELSE 'ok' END AS status
FROM records
