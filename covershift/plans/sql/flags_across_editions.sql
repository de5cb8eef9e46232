-- with: edition_cells
SELECT unit_id, early_year, late_year, from_class, to_class, severity, old_e4 / 1e4 AS old_acres,
       new_e4 / 1e4 AS new_acres,
       CASE WHEN new_e4 = 0 THEN 'resolved' WHEN old_e4 = 0 THEN 'introduced' ELSE 'kept' END
         AS outcome
FROM edition_cells WHERE severity IS NOT NULL AND new_e4 + old_e4 > 0
