-- with: raster_pair_pixels
SELECT unit_id, edition, early_year, late_year, land_cover, early / 4046.86e0 AS early_acres,
       loss / 4046.86e0 AS loss_acres, gain / 4046.86e0 AS gain_acres,
       (gain - loss) / 4046.86e0 / (late_year - early_year) AS net_acres_per_year,
       net_acres_per_year / nullif(early_acres, 0) AS annual_rate
FROM (
  SELECT unit_id, edition, early_year, late_year, class_name AS land_cover,
         sum(if(ord = from_ord, pixels, 0)) AS early, sum(if(ord <> to_ord, pixels, 0)) AS loss,
         sum(if(ord <> from_ord, pixels, 0)) AS gain
  FROM raster_pair_pixels JOIN cover_classes ON ord IN (from_ord, to_ord)
  GROUP BY ALL
)
