-- with: class_and_total_pixels
SELECT state, edition, period, land_cover, sum(early_pixels) / 4046.86e0 AS early_acres,
       sum(late_pixels) / 4046.86e0 AS late_acres,
       sum(late_pixels - early_pixels) / 4046.86e0 AS net_acres
FROM (
  SELECT *, unnest([unit_id[6:7], 'ALL']) AS state,
         CASE WHEN early_year = t1 AND late_year = t2 THEN 'T1-T2'
              WHEN early_year = t2 AND late_year = t3 THEN 'T2-T3' END AS period
  FROM class_and_total_pixels JOIN mapped_years USING (unit_id)
)
WHERE period IS NOT NULL
GROUP BY ALL HAVING sum(early_pixels + late_pixels) > 0
