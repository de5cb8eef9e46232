-- with: merged_rows, code_pairs, expected_rasters
WITH deliveries AS (
  SELECT tile_id, unit_id, edition, early_year, late_year, sum(coalesce(pixel_count, 0)) AS pixels,
         count(*) AS n_rows
  FROM merged_rows WHERE edition = '2024ed' GROUP BY ALL
), coverage AS (
  SELECT unit_id, sum(n_rows)::BIGINT AS n_rows,
         count(*) FILTER (pixels IS NULL OR tile_x IS NULL
                          OR pixels NOT BETWEEN 0.99 * area_m2 AND 1.01 * area_m2) AS gaps
  FROM (SELECT * FROM map_tiles JOIN expected_rasters USING (unit_id) WHERE edition = '2024ed')
  FULL JOIN deliveries USING (tile_id, unit_id, edition, early_year, late_year)
  GROUP BY ALL
), sums AS (
  SELECT unit_id, early_year, late_year, code, sum(pixel_count) AS pixels,
         sum(sum(pixel_count)) OVER (PARTITION BY unit_id, early_year, late_year) AS mapped
  FROM merged_rows JOIN change_lookup USING (code)
  WHERE edition = '2024ed' AND label IS NOT NULL GROUP BY unit_id, early_year, late_year, code
), cells AS (
  SELECT unit_id, early_year, late_year, from_ord, to_ord, severity, mapped / 4046.86e0 AS total,
         round(avg(pixels / 4046.86e0) * 1e4) / 1e4 AS acres
  FROM sums JOIN code_pairs USING (code) GROUP BY ALL
), verdicts AS (
  SELECT unit_id, early_year, late_year, from_ord, to_ord,
         min(lower(trim(verdict, ' '))) AS said
  FROM (
    SELECT * FROM flag_reviews WHERE edition = '2024ed'
    QUALIFY row_number() OVER (PARTITION BY tile_id, unit_id, early_year, late_year, code
                               ORDER BY reviewed_at DESC, review_id DESC) = 1
  ) JOIN code_pairs USING (code)
  LEFT JOIN latest_fixes USING (tile_id, unit_id, edition, early_year, late_year)
  WHERE coalesce(issued_at <= reviewed_at, true) AND lower(trim(verdict, ' ')) IN ('error', 'real')
  GROUP BY ALL
), flags AS (
  SELECT unit_id, if(severity = 'invalid', severity, coalesce(said, 'open')) AS finding
  FROM cells LEFT JOIN verdicts USING (unit_id, early_year, late_year, from_ord, to_ord)
  WHERE acres > 0 AND (severity = 'invalid' OR severity = 'unlikely' AND acres / total >= 0.00005e0)
), counties AS (
  SELECT unit_id, n_rows, coalesce(gaps, 0) AS n_gaps,
         count(*) FILTER (finding = 'invalid') AS n_invalid,
         count(*) FILTER (finding = 'error') AS n_error,
         count(*) FILTER (finding = 'real') AS n_real, count(*) FILTER (finding = 'open') AS n_open
  FROM mapped_years FULL JOIN coverage USING (unit_id) LEFT JOIN flags USING (unit_id)
  GROUP BY ALL
)
SELECT unit_id,
       CASE WHEN n_rows IS NULL OR n_gaps > 0 THEN 'incomplete'
            WHEN n_invalid + n_error > 0 THEN 'fix'
            WHEN n_open > 0 THEN 'inspect' ELSE 'released' END AS status,
       n_gaps, n_invalid, n_error, n_real, n_open, if(status = 'released', n_rows, 0) AS n_published
FROM counties
