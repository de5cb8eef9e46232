-- Every pixel of every map that has a configured class.
SELECT unit_id, edition, map_year, 32 * chip_x + i % 32 AS x, 32 * chip_y + i // 32 AS y,
       ord::INT AS ord, abbrev
FROM (SELECT * EXCLUDE (pixels), unnest(pixels) AS ord, unnest(range(1024)) AS i FROM cover_chips)
JOIN cover_classes USING (ord)
