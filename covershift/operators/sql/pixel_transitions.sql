-- Every pixel with a class in two consecutive years of an edition.
-- with: class_map_pixels
SELECT p.*, a.x, a.y, a.ord AS from_ord, b.ord AS to_ord, a.abbrev AS from_class,
       b.abbrev AS to_class
FROM (
  SELECT unit_id, edition, map_year AS early_year,
         lead(map_year) OVER (PARTITION BY unit_id, edition ORDER BY map_year) AS late_year
  FROM (SELECT DISTINCT unit_id, edition, map_year FROM cover_chips)
) p
JOIN class_map_pixels a
  ON a.unit_id = p.unit_id AND a.edition = p.edition AND a.map_year = p.early_year
JOIN class_map_pixels b
  ON b.unit_id = p.unit_id AND b.edition = p.edition AND b.map_year = p.late_year
 AND b.x = a.x AND b.y = a.y
