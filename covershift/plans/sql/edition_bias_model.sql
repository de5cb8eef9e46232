-- with: tile_pair_pixels
SELECT from_class, to_class, count(*) AS n_observations, regr_slope(y, x) AS slope,
       regr_intercept(y, x) AS intercept, corr(y, x) ^ 2 AS r_squared
FROM (
  SELECT from_class, to_class, ln(o.pixels) AS x, ln(n.pixels) AS y
  FROM tile_pair_pixels o
  JOIN tile_pair_pixels n USING (tile_id, unit_id, early_year, late_year, from_class, to_class)
  WHERE o.edition = '2022ed' AND n.edition = '2024ed' AND n.is_change
)
GROUP BY ALL HAVING count(*) >= 30 AND count(DISTINCT x) >= 10 AND count(DISTINCT y) >= 10
