-- with: tile_pair_pixels
SELECT p.unit_id, edition, early_year, late_year, from_class, to_class,
       row_number() OVER (cell ORDER BY pixels DESC, tile_id)::INT AS rank_no,
       severity, tile_id, tile_x, tile_y, pixels, pixels / sum(pixels) OVER cell AS pair_share
FROM tile_pair_pixels p LEFT JOIN map_tiles USING (tile_id)
WHERE severity IS NOT NULL
WINDOW cell AS (PARTITION BY p.unit_id, edition, early_year, late_year, from_class, to_class)
QUALIFY rank_no <= 3
