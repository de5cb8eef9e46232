-- with: code_pairs
SELECT edition, from_class, to_class, severity, count(*) AS n_items,
       count(*) FILTER (said = 'error') AS n_error, count(*) FILTER (said = 'real') AS n_real,
       n_items - n_error - n_real AS n_open, n_error / nullif(n_error + n_real, 0) AS error_rate
FROM (
  SELECT edition, code, lower(trim(verdict, ' ')) AS said FROM flag_reviews
  QUALIFY row_number() OVER (
    PARTITION BY tile_id, unit_id, edition, early_year, late_year, code
    ORDER BY reviewed_at DESC, review_id DESC) = 1
)
JOIN code_pairs USING (code)
WHERE severity IS NOT NULL
GROUP BY edition, from_class, to_class, severity
