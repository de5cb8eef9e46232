-- with: tile_pair_pixels
SELECT from_class, to_class, count(*) AS n_deliveries,
       count(*) / (
         SELECT count(DISTINCT (tile_id, unit_id, edition, early_year, late_year)) FROM rat_rows
       ) AS delivery_share,
       count(*) FILTER (pixels = 1) AS n_single_pixel, max(pixels) AS max_pixels
FROM tile_pair_pixels WHERE is_change AND severity IS NULL
GROUP BY from_class, to_class HAVING delivery_share < 0.01e0
