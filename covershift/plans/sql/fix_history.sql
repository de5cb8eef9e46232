SELECT fix_id, tile_id, unit_id, edition, early_year, late_year,
       row_number() OVER versions::INT AS version_no, issued_at AS valid_from,
       lead(issued_at) OVER versions AS valid_to, len(entries) = 0 AS withdrawn, pixels,
       coalesce(lag(pixels) OVER versions, original) AS previous_pixels
FROM (
  SELECT DISTINCT *, coalesce(list_sum([e.pixel_count FOR e IN entries]), 0)::BIGINT AS pixels
  FROM rat_fixes
)
LEFT JOIN (
  SELECT tile_id, unit_id, edition, early_year, late_year,
         sum(coalesce(pixel_count, 0))::BIGINT AS original
  FROM rat_rows GROUP BY ALL
) USING (tile_id, unit_id, edition, early_year, late_year)
WINDOW versions AS (
  PARTITION BY tile_id, unit_id, edition, early_year, late_year ORDER BY issued_at, fix_id)
