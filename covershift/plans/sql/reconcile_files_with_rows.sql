-- with: ingest_rat_files
WITH codes AS (
  SELECT unit_id, edition, early_year, late_year, code,
         count(record_no) AS n_records, count(tile_id) AS n_rows,
         coalesce(sum(pixel_count) FILTER (code IS NOT NULL AND tile_id IS NULL), 0) AS f,
         coalesce(sum(pixel_count) FILTER (code IS NOT NULL AND tile_id IS NOT NULL), 0) AS t
  FROM (SELECT * FROM ingest_rat_files UNION ALL BY NAME SELECT * FROM rat_rows)
  GROUP BY ALL
)
SELECT unit_id, edition, early_year, late_year, sum(f)::BIGINT AS file_pixels,
       sum(t)::BIGINT AS tile_pixels, sum(abs(f - t))::BIGINT AS gap_pixels,
       count(*) FILTER ((f > 0) <> (t > 0)) AS n_codes_apart,
       CASE WHEN sum(n_rows) = 0 THEN 'file_only'
            WHEN sum(n_records) = 0 THEN 'tiles_only'
            WHEN gap_pixels > 0.05 * tile_pixels THEN 'differs'
            ELSE 'agrees' END AS status
FROM codes GROUP BY unit_id, edition, early_year, late_year
