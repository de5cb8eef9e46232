-- The fix in force for each delivery.
SELECT * FROM rat_fixes
QUALIFY row_number() OVER (
  PARTITION BY tile_id, unit_id, edition, early_year, late_year ORDER BY issued_at DESC, fix_id DESC
) = 1
