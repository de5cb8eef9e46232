-- with: latest_fixes
SELECT tile_id, unit_id, edition, early_year, late_year,
       generate_subscripts(entries, 1)::INT AS entry_no, fix_id, issued_at,
       unnest(entries, recursive := true)
FROM latest_fixes
