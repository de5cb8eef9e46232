-- with: class_map_pixels
SELECT unit_id, a AS t1_class, b AS t2_class, c AS t3_class,
       CASE WHEN a = b AND b = c THEN 'stable'
            WHEN a <> b AND b = c THEN 'early_change'
            WHEN a = b AND b <> c THEN 'late_change'
            WHEN a <> b AND a = c THEN 'flip_back'
            ELSE 'changed_twice' END AS kind,
       count(*) AS pixels, count(*) / 4046.86e0 AS acres
FROM (
  SELECT unit_id, x, y, max(abbrev) FILTER (map_year = t1) AS a,
         max(abbrev) FILTER (map_year = t2) AS b, max(abbrev) FILTER (map_year = t3) AS c
  FROM class_map_pixels JOIN mapped_years USING (unit_id)
  WHERE edition = '2024ed' AND t1 < t2 AND t2 < t3
  GROUP BY ALL
)
WHERE a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL
GROUP BY ALL
