-- with: matrix_cells, shared_periods
WITH cells AS (
  SELECT unit_id, early_year, late_year, from_class, to_class, edition = '2024ed' AS is_new,
         e4 AS mean_e4, round(pixels / 4046.86e0 * 1e4)::BIGINT AS sum_e4
  FROM matrix_cells SEMI JOIN shared_periods USING (unit_id, early_year, late_year)
  WHERE edition IN ('2024ed', '2022ed')
), totals AS (
  SELECT unit_id, early_year, late_year, nullif(sum(mean_e4), 0) AS mean_total,
         nullif(sum(sum_e4), 0) AS sum_total
  FROM cells WHERE is_new GROUP BY ALL
), ratios AS (
  SELECT unit_id, early_year, late_year, from_class, to_class,
         sum(if(is_new, mean_e4, -mean_e4)) / max(mean_total) AS mean_ratio,
         sum(if(is_new, sum_e4, -sum_e4)) / max(sum_total) AS sum_ratio
  FROM cells JOIN totals USING (unit_id, early_year, late_year) GROUP BY ALL
)
SELECT *, CASE WHEN abs(mean_ratio) >= 0.05e0 AND abs(sum_ratio) >= 0.05e0 THEN 'both'
               WHEN abs(mean_ratio) >= 0.05e0 THEN 'mean'
               WHEN abs(sum_ratio) >= 0.05e0 THEN 'sum' END AS significant_by
FROM ratios WHERE significant_by IS NOT NULL
