-- with: raster_pair_pixels
SELECT state, edition, period, from_class, to_class, sum(pixels) / 4046.86e0 AS acres,
       count(DISTINCT unit_id) AS n_units,
       sum(pixels) / sum(sum(pixels)) OVER (PARTITION BY state, edition, period) AS change_share
FROM (
  SELECT *, unnest([unit_id[6:7], 'ALL']) AS state,
         CASE WHEN early_year = t1 AND late_year = t2 THEN 'T1-T2'
              WHEN early_year = t2 AND late_year = t3 THEN 'T2-T3' END AS period
  FROM raster_pair_pixels JOIN mapped_years USING (unit_id)
)
WHERE is_change AND period IS NOT NULL
GROUP BY state, edition, period, from_class, to_class
