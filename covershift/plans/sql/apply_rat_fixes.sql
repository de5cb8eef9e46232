-- with: latest_fixes
SELECT tile_id, unit_id, edition, early_year, late_year, fix_id, count(*) AS n_rows,
       count(DISTINCT code) AS n_codes, sum(coalesce(pixel_count, 0))::BIGINT AS pixels,
       max(made_at) AS made_at
FROM (
  SELECT * FROM rat_rows
  ANTI JOIN latest_fixes USING (tile_id, unit_id, edition, early_year, late_year)
  UNION ALL BY NAME
  SELECT * EXCLUDE (entries), issued_at AS made_at, unnest(entries, recursive := true)
  FROM latest_fixes
)
GROUP BY ALL
