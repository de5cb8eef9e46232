-- with: pixel_transitions
WITH changed AS (
  SELECT * FROM pixel_transitions WHERE from_ord <> to_ord
), touched AS (
  SELECT DISTINCT * EXCLUDE (dx, dy) REPLACE (x + dx AS x, y + dy AS y), true AS has_neighbour
  FROM changed, range(-1, 2) AS xs(dx), range(-1, 2) AS ys(dy)
  WHERE dx <> 0 OR dy <> 0
)
SELECT unit_id, edition, early_year, late_year, from_class, to_class, count(*) AS pixels,
       count(*) - count(has_neighbour) AS isolated_pixels, isolated_pixels / pixels AS isolated_share
FROM changed NATURAL LEFT JOIN touched
GROUP BY unit_id, edition, early_year, late_year, from_class, to_class
