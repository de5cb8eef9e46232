-- with: expected_rasters
WITH numbered AS (
  SELECT *, row_number() OVER (
    PARTITION BY tile_id, unit_id, edition, early_year, late_year, code, pixel_count, made_at
  ) AS copy_no
  FROM rat_rows
)
SELECT r.unit_id, edition, early_year, late_year,
       CASE WHEN copy_no > 1 THEN 'repeat'
            WHEN code IS NULL THEN 'null_code'
            WHEN pixel_count IS NULL THEN 'null_count'
            WHEN label IS NULL THEN 'unknown_code'
            WHEN y.unit_id IS NULL THEN 'unknown_unit'
            WHEN file_path IS NULL THEN 'unexpected_period'
            WHEN tile_x IS NULL THEN 'unknown_tile'
            ELSE 'ok' END AS status,
       count(*) AS n_rows, sum(coalesce(pixel_count, 0))::BIGINT AS pixels
FROM numbered r
LEFT JOIN change_lookup USING (code)
LEFT JOIN expected_rasters USING (unit_id, edition, early_year, late_year)
LEFT JOIN map_tiles USING (tile_id, unit_id)
LEFT JOIN mapped_years y ON y.unit_id = r.unit_id
GROUP BY ALL
