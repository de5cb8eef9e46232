-- with: split_lookup, rasters
WITH classes AS (
  SELECT early_class AS name, row_number() OVER (ORDER BY min(line_no))::INT AS ord,
         count(*) OVER ()::INT AS n
  FROM split_lookup GROUP BY early_class
), means AS (
  SELECT unit_id, edition, early_year, late_year, early_class, late_class,
         round(avg(pixels / 4046.86e0) * 1e4)::BIGINT AS e4
  FROM (
    SELECT unit_id, edition, early_year, late_year, code, sum(pixel_count) AS pixels
    FROM rat_rows GROUP BY ALL
  )
  JOIN split_lookup USING (code)
  WHERE early_class <> late_class
  GROUP BY ALL
), layout AS (
  SELECT a.name AS early_class, b.name AS late_class, unnest([
    {row_label: a.name, col_label: b.name, row_ord: a.ord, col_ord: b.ord, sign: 1},
    {row_label: a.name, col_label: 'Decrease', row_ord: a.ord, col_ord: a.n + 1, sign: 1},
    {row_label: 'Increase', col_label: b.name, row_ord: a.n + 1, col_ord: b.ord, sign: 1},
    {row_label: 'Increase', col_label: 'Decrease', row_ord: a.n + 1, col_ord: a.n + 1, sign: 1},
    {row_label: 'Decrease', col_label: a.name, row_ord: a.n + 2, col_ord: a.ord, sign: 1},
    {row_label: 'Net Change', col_label: b.name, row_ord: a.n + 3, col_ord: b.ord, sign: 1},
    {row_label: 'Net Change', col_label: a.name, row_ord: a.n + 3, col_ord: a.ord, sign: -1}
  ], recursive := true)
  FROM classes a, classes b
)
SELECT unit_id, edition, early_year, late_year, row_label, col_label, row_ord, col_ord,
       sum(sign * coalesce(e4, 0)) / 1e4 AS acres
FROM rasters
CROSS JOIN layout
LEFT JOIN means USING (unit_id, edition, early_year, late_year, early_class, late_class)
GROUP BY ALL
