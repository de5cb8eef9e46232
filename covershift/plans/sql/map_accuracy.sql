-- with: class_map_pixels
WITH readings AS (
  SELECT * FROM ground_points WHERE design = 'random'
  QUALIFY row_number() OVER (
    PARTITION BY unit_id, x, y, map_year ORDER BY seen_at DESC, point_id DESC) = 1
), samples AS (
  SELECT edition, map_year, p.ord AS mapped, c.ord AS seen
  FROM readings JOIN cover_classes c ON seen_class = class_name
  JOIN class_map_pixels p USING (unit_id, map_year, x, y)
), strata AS (
  SELECT edition, map_year, ord AS mapped, count(*) / 4046.86e0 AS acres
  FROM class_map_pixels GROUP BY ALL
), cells AS (
  SELECT edition, map_year, mapped, seen, class_name, acres, coalesce(found, 0) AS n,
         sum(coalesce(found, 0)) OVER (PARTITION BY edition, map_year, mapped) AS size
  FROM strata CROSS JOIN (SELECT ord AS seen, class_name FROM cover_classes)
  LEFT JOIN (SELECT *, count(*) AS found FROM samples GROUP BY ALL)
    USING (edition, map_year, mapped, seen)
), classes AS (
  SELECT edition, map_year, class_name AS land_cover,
         sum(if(mapped = seen, acres, 0)) AS mapped_acres,
         sum(if(mapped = seen, size, 0))::BIGINT AS n_mapped, sum(n)::BIGINT AS n_seen,
         sum(if(mapped = seen, n, 0))::BIGINT AS n_agree,
         sum(acres * if(size > 1, n / size, (mapped = seen)::INT)) AS adjusted_acres,
         sqrt(sum(if(size > 1, acres ** 2 * (n / size) * (1 - n / size) / (size - 1), 0)))
           AS error_acres
  FROM cells GROUP BY ALL
)
SELECT * EXCLUDE (adjusted_acres, error_acres), n_agree / nullif(n_mapped, 0) AS users_accuracy,
       n_agree / nullif(n_seen, 0) AS producers_accuracy, adjusted_acres, error_acres
FROM classes WHERE mapped_acres > 0 OR n_seen > 0
