-- with: latest_fixes, code_pairs
SELECT tile_id, unit_id, edition, early_year, late_year, from_class, to_class, fix_id, severity,
       coalesce(sum(pixel_count) FILTER (made_at IS NOT NULL), 0)::BIGINT AS pixels_before,
       coalesce(sum(pixel_count) FILTER (made_at IS NULL), 0)::BIGINT AS pixels_after,
       CASE WHEN pixels_after = 0 THEN 'cleared' WHEN pixels_before = 0 THEN 'new' ELSE 'remains' END
         AS outcome
FROM (
  SELECT r.*, fix_id
  FROM rat_rows r JOIN latest_fixes USING (tile_id, unit_id, edition, early_year, late_year)
  UNION ALL BY NAME
  SELECT * EXCLUDE (entries), unnest(entries, recursive := true) FROM latest_fixes
)
JOIN code_pairs USING (code)
WHERE severity IS NOT NULL
GROUP BY tile_id, unit_id, edition, early_year, late_year, from_class, to_class, fix_id, severity
HAVING pixels_before + pixels_after > 0
