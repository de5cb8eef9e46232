-- with: dense_cells
SELECT unit_id, edition, early_year, late_year, cover_class, lost / 1e4 AS decrease_acres,
       gained / 1e4 AS increase_acres, (gained - lost) / 1e4 AS net_acres
FROM (
  SELECT unit_id, edition, early_year, late_year, from_class AS cover_class, sum(e4) AS lost
  FROM dense_cells GROUP BY ALL
)
NATURAL JOIN (
  SELECT unit_id, edition, early_year, late_year, to_class AS cover_class, sum(e4) AS gained
  FROM dense_cells GROUP BY ALL
)
