-- with: classified_rows
WITH pairs AS (
  SELECT tile_id, unit_id, early_year, late_year, from_ord, to_ord, from_class, to_class,
         coalesce(sum(px) FILTER (is_change AND edition = '2022ed'), 0) AS old,
         coalesce(sum(px) FILTER (is_change AND edition = '2024ed'), 0) AS new,
         bool_or(edition = '2022ed') AS has_old, bool_or(edition = '2024ed') AS has_new
  FROM classified_rows GROUP BY ALL
)
SELECT tile_id, unit_id, early_year, late_year, sum(old)::BIGINT AS old_pixels,
       sum(new)::BIGINT AS new_pixels, sum(abs(new - old))::BIGINT AS gap_pixels,
       gap_pixels / (old_pixels + new_pixels) AS disagreement,
       first(from_class ORDER BY abs(new - old) DESC, from_ord, to_ord) AS from_class,
       first(to_class ORDER BY abs(new - old) DESC, from_ord, to_ord) AS to_class
FROM pairs
GROUP BY tile_id, unit_id, early_year, late_year
HAVING bool_or(has_old) AND bool_or(has_new) AND gap_pixels > 0
