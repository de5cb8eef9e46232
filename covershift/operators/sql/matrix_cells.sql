-- The cells between different classes, in ten-thousandths of an acre: the mean of their codes.
-- with: classified_rows
SELECT unit_id, edition, early_year, late_year, from_ord, to_ord, from_class, to_class,
       rule_no, severity, color_hex, count(*) AS n_codes, sum(pixels)::BIGINT AS pixels,
       round(avg(pixels / 4046.86e0) * 1e4)::BIGINT AS e4
FROM (
  SELECT unit_id, edition, early_year, late_year, from_ord, to_ord, from_class, to_class,
         rule_no, severity, color_hex, code, sum(pixel_count) AS pixels
  FROM classified_rows WHERE is_change AND pixel_count IS NOT NULL GROUP BY ALL
)
GROUP BY ALL
