-- with: file_reports
SELECT * FROM county_outcomes
LEFT JOIN (
  SELECT unit_id, count(*) AS n_rows,
         count(*) FILTER (severity = 'invalid') AS n_invalid,
         count(*) FILTER (severity = 'unlikely') AS n_unlikely,
         sum(amount) FILTER (
           row_label = 'Increase' AND col_label = 'Decrease' AND NOT contains(sheet, '_')
         ) AS change_acres
  FROM file_reports GROUP BY unit_id
) USING (unit_id)
