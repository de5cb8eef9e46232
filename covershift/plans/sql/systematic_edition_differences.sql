-- with: edition_cells
SELECT from_class, to_class, count(*) AS n_periods, count(*) FILTER (diff_ratio > 0) AS n_up,
       count(*) FILTER (diff_ratio < 0) AS n_down, median(diff_ratio) AS median_ratio,
       avg(abs(diff_ratio)) AS mean_abs_ratio,
       n_up + n_down >= 10 AND greatest(n_up, n_down) >= 0.8 * (n_up + n_down) AS systematic
FROM edition_cells WHERE diff_ratio IS NOT NULL
GROUP BY from_class, to_class
