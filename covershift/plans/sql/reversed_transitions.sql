-- with: tile_pair_pixels
SELECT a.unit_id, a.edition, a.early_year, a.late_year AS middle_year, b.late_year,
       a.from_class, a.to_class, count(*) AS n_tiles,
       sum(least(a.pixels, b.pixels))::BIGINT AS reversed_pixels, forward_pixels,
       sum(least(a.pixels, b.pixels)) / max(forward_pixels) AS reversed_share
FROM (
  SELECT *, sum(pixels) OVER (
    PARTITION BY unit_id, edition, early_year, late_year, from_ord, to_ord)::BIGINT AS forward_pixels
  FROM tile_pair_pixels WHERE is_change
) a
JOIN tile_pair_pixels b
  ON b.tile_id = a.tile_id AND b.unit_id = a.unit_id AND b.edition = a.edition
 AND b.early_year = a.late_year AND b.from_ord = a.to_ord AND b.to_ord = a.from_ord
GROUP BY ALL
