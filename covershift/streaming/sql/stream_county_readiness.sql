-- with: expected_rasters
SELECT unit_id, count(*) AS n_expected, count(received_at) AS n_received,
       CASE WHEN n_received = n_expected THEN max(received_at) END AS ready_at
FROM mapped_years
JOIN map_tiles USING (unit_id)
JOIN expected_rasters USING (unit_id)
LEFT JOIN (
  SELECT tile_id, unit_id, edition, early_year, late_year, min(made_at) AS received_at
  FROM rat_rows GROUP BY ALL
) USING (tile_id, unit_id, edition, early_year, late_year)
WHERE t1 < t2 AND t2 < t3
GROUP BY unit_id
