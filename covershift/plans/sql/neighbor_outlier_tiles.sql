-- with: tile_pair_pixels
WITH placed AS (
  SELECT tile_id, unit_id, edition, early_year, late_year, tile_x, tile_y, sum(pixels) AS counted,
         coalesce(sum(pixels) FILTER (is_change), 0) AS changed
  FROM tile_pair_pixels JOIN map_tiles USING (tile_id, unit_id) GROUP BY ALL
)
SELECT * FROM (
  SELECT a.tile_id, unit_id, edition, early_year, late_year, a.tile_x, a.tile_y,
         count(*) AS n_neighbors, a.changed / a.counted AS change_share,
         sum(b.changed) / sum(b.counted) AS neighbor_share
  FROM placed a JOIN placed b USING (unit_id, edition, early_year, late_year)
  WHERE a.tile_id <> b.tile_id AND abs(a.tile_x - b.tile_x) <= 1 AND abs(a.tile_y - b.tile_y) <= 1
  GROUP BY ALL
)
WHERE n_neighbors >= 3 AND change_share > 3 * neighbor_share
