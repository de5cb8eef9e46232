-- with: class_map_pixels
SELECT *, pixels / sum(pixels) OVER (PARTITION BY unit_id, map_year, old_class) AS old_share,
       sum(if(old_class = new_class, pixels, 0)) OVER one_map / sum(pixels) OVER one_map AS agreement
FROM (
  SELECT unit_id, map_year, o.abbrev AS old_class, n.abbrev AS new_class, count(*) AS pixels
  FROM class_map_pixels o JOIN class_map_pixels n USING (unit_id, map_year, x, y)
  WHERE o.edition = '2022ed' AND n.edition = '2024ed'
  GROUP BY ALL
)
WINDOW one_map AS (PARTITION BY unit_id, map_year)
