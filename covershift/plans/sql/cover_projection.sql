-- with: raster_pair_pixels
WITH RECURSIVE latest AS (
  SELECT *, pixels / sum(pixels) OVER (PARTITION BY unit_id, early_year, late_year, from_ord) AS share
  FROM raster_pair_pixels WHERE edition = '2024ed'
  QUALIFY rank() OVER (PARTITION BY unit_id ORDER BY late_year DESC, early_year DESC) = 1
), steps AS (
  SELECT unit_id, 0 AS step_no, to_ord AS ord, sum(pixels) / 4046.86e0 AS acres
  FROM latest GROUP BY ALL
  UNION ALL
  SELECT s.unit_id, step_no + 1, coalesce(to_ord, ord), sum(acres * coalesce(share, 1))
  FROM steps s LEFT JOIN latest l ON l.unit_id = s.unit_id AND from_ord = ord
  WHERE step_no < 10
  GROUP BY ALL
)
SELECT unit_id, step_no::INT AS step_no, class_name AS land_cover,
       (late_year + step_no * (late_year - early_year))::INT AS map_year, coalesce(acres, 0) AS acres
FROM (SELECT DISTINCT unit_id, early_year, late_year FROM latest)
CROSS JOIN range(1, 11) AS numbers(step_no)
CROSS JOIN cover_classes
LEFT JOIN steps USING (unit_id, step_no, ord)
