-- The attribute rows as they stand after all fixes.
-- with: latest_fixes
SELECT tile_id, unit_id, edition, early_year, late_year, code, pixel_count
FROM rat_rows ANTI JOIN latest_fixes USING (tile_id, unit_id, edition, early_year, late_year)
UNION ALL
SELECT tile_id, unit_id, edition, early_year, late_year, unnest(entries, recursive := true)
FROM latest_fixes
