-- The header of every file, read from its hexadecimal form, and whether the file is usable.
WITH named AS (
  SELECT file_path, hex(content) AS h, octet_length(content) AS n_bytes,
         regexp_extract(
           file_path, '^([^/]+)/([^/]+)/input/[^/]*_(\d{4})_?(\d{4})(?:_v2)?\.tif\.vat\.dbf$',
           ['edition', 'unit_id', 'y1', 'y2']
         ) AS p
  FROM rat_files
), headers AS (
  SELECT *,
         try_cast('0x' || h[15:16] || h[13:14] || h[11:12] || h[9:10] AS BIGINT) AS n_records,
         try_cast('0x' || h[19:20] || h[17:18] AS BIGINT) AS header_length,
         try_cast('0x' || h[23:24] || h[21:22] AS BIGINT) AS record_length
  FROM named
), descriptors AS (
  SELECT file_path, i, substr(h, 64 * i + 1, 64) AS d
  FROM (SELECT *, unnest(range(1, least(header_length, n_bytes) // 32)) AS i FROM headers)
  QUALIFY NOT bool_or(d[1:2] = '0D') OVER (PARTITION BY file_path ORDER BY i)
), fields AS (
  SELECT file_path, i, d[1:12] AS name, ('0x' || d[33:34])::INT AS width,
         (1 + sum(width) OVER (PARTITION BY file_path ORDER BY i) - width)::INT AS start
  FROM descriptors
), wanted AS (
  SELECT file_path,
         min([start, width]) FILTER (name = hex('Value') || '00') AS code_field,
         min([start, width]) FILTER (name = hex('Count') || '00') AS count_field
  FROM fields GROUP BY ALL
)
SELECT * EXCLUDE (p), p.unit_id AS unit_id, p.edition AS edition,
       try_cast(p.y1 AS INT) AS early_year, try_cast(p.y2 AS INT) AS late_year,
       CASE
         WHEN NOT ends_with(file_path, '.tif.vat.dbf') THEN 'ignored'
         WHEN p.edition = '' OR file_path <> format(
           '{0}/{1}/input/{1}_landcoverchange_{2}.tif.vat.dbf', p.edition, p.unit_id,
           CASE p.edition WHEN '2022ed' THEN p.y1 || p.y2 || '_v2' ELSE p.y1 || '_' || p.y2 END
         ) THEN 'bad_path'
         WHEN n_bytes = 0 THEN 'empty'
         WHEN h[1:2] <> '03' THEN 'not_dbf'
         WHEN n_bytes < 32 OR n_bytes < header_length + n_records * record_length THEN 'truncated'
         WHEN code_field IS NULL OR count_field IS NULL THEN 'missing_field'
         ELSE 'ok'
       END AS status
FROM headers LEFT JOIN wanted USING (file_path)
