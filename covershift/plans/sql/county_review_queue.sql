-- with: significant_unlikely_flags, significant_differences
WITH findings AS (
  SELECT unit_id, count(invalid) AS n_invalid,
         coalesce(sum(round(invalid * 1e4)), 0) / 1e4 AS invalid_acres,
         count(unlikely) AS n_unlikely, count(difference) AS n_differences
  FROM (
    SELECT unit_id FROM rasters
    UNION ALL BY NAME
    SELECT unit_id, acres AS invalid FROM flagged_transitions
    WHERE edition = '2024ed' AND severity = 'invalid'
    UNION ALL BY NAME
    SELECT unit_id, acres AS unlikely FROM significant_unlikely_flags WHERE edition = '2024ed'
    UNION ALL BY NAME
    SELECT unit_id, diff_ratio AS difference FROM significant_differences
  )
  GROUP BY unit_id
)
SELECT *,
       CASE WHEN n_invalid > 0 THEN 'fix'
            WHEN n_unlikely > 0 OR n_differences > 0 THEN 'inspect'
            ELSE 'pass' END AS action,
       row_number() OVER (
         ORDER BY invalid_acres DESC, n_unlikely DESC, n_differences DESC, unit_id) AS queue_no
FROM findings
