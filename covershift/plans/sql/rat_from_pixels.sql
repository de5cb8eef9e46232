-- with: pixel_transitions, code_pairs
SELECT unit_id, edition, early_year, late_year, from_class, to_class, code, count(*) AS pixel_count
FROM pixel_transitions
LEFT JOIN (SELECT from_ord, to_ord, min(code) AS code FROM code_pairs GROUP BY ALL)
  USING (from_ord, to_ord)
GROUP BY ALL
