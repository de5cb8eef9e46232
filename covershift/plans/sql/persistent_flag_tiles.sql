-- with: tile_pair_pixels
SELECT tile_id, unit_id, from_class, to_class, severity, count(*) AS n_rasters,
       count(DISTINCT edition) AS n_editions, count(DISTINCT (early_year, late_year)) AS n_periods,
       min(pixels) AS min_pixels, max(pixels) AS max_pixels
FROM tile_pair_pixels WHERE severity IS NOT NULL AND pixels >= 4047
GROUP BY ALL HAVING count(*) >= 2
