-- Every declared record of the usable files, deleted or not.
-- with: dbase_files
WITH records AS (
  SELECT * EXCLUDE (h),
         substr(h, 2 * (header_length + (record_no - 1) * record_length) + 1, 2 * record_length) AS r
  FROM (SELECT *, unnest(range(1, n_records + 1)) AS record_no FROM dbase_files WHERE status = 'ok')
), numbers AS (
  SELECT *, [
    CASE WHEN number = floor(number) THEN try_cast(number AS BIGINT) END
    FOR number IN [
      try_cast(trim(unhex(substr(r, 2 * f[1] + 1, 2 * f[2]))::VARCHAR) AS DECIMAL(38, 15))
      FOR f IN [code_field, count_field]
    ]
  ] AS parsed
  FROM records
)
SELECT file_path, unit_id, edition, early_year, late_year, record_no::INT AS record_no,
       r[1:2] = '2A' AS deleted, parsed[1] AS code, parsed[2] AS pixel_count
FROM numbers
