-- with: dense_cells
SELECT unit_id, edition, early_year, late_year, sum(e4) / 1e4 AS change_acres
FROM dense_cells GROUP BY ALL
