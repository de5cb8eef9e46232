-- with: flagged_transitions, tile_pair_pixels
SELECT f.unit_id, edition, early_year, late_year, from_class, to_class, tile_id, pixels,
       acres AS cell_acres, tile_x, tile_y
FROM flagged_transitions f
JOIN tile_pair_pixels USING (unit_id, edition, early_year, late_year, from_class, to_class)
LEFT JOIN map_tiles USING (tile_id)
WHERE f.severity = 'invalid'
