-- with: raster_pair_pixels
SELECT unit_id, edition, early_year, late_year, from_class, to_class, pixels,
       pixels / 4046.86e0 AS acres,
       pixels / sum(pixels) OVER (
         PARTITION BY unit_id, edition, early_year, late_year, from_class) AS from_share,
       pixels / sum(pixels) OVER (
         PARTITION BY unit_id, edition, early_year, late_year, to_class) AS to_share
FROM raster_pair_pixels
