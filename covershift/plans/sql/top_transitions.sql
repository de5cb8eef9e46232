-- with: raster_pair_pixels
SELECT unit_id, edition, early_year, late_year, row_number() OVER ranked::INT AS rank_no,
       from_class, to_class, pixels / 4046.86e0 AS acres,
       pixels / sum(pixels) OVER raster AS change_share,
       sum(pixels) OVER ranked / sum(pixels) OVER raster AS running_share
FROM raster_pair_pixels WHERE is_change
WINDOW raster AS (PARTITION BY unit_id, edition, early_year, late_year),
       ranked AS (PARTITION BY unit_id, edition, early_year, late_year
                  ORDER BY pixels DESC, from_ord, to_ord)
QUALIFY rank_no <= 5
