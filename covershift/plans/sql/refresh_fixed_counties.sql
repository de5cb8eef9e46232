-- with: latest_fixes, code_pairs
WITH merged AS (
  SELECT unit_id, edition, early_year, late_year, code, pixel_count
  FROM rat_rows ANTI JOIN latest_fixes USING (tile_id, unit_id, edition, early_year, late_year)
  UNION ALL
  SELECT unit_id, edition, early_year, late_year, unnest(entries, recursive := true)
  FROM latest_fixes
), sums AS (
  SELECT unit_id, edition, early_year, late_year, code, sum(pixel_count) AS pixels
  FROM merged GROUP BY ALL
), cells AS (
  SELECT unit_id, edition, early_year, late_year, from_ord, to_ord, severity,
         coalesce(round(avg(pixels / 4046.86e0) FILTER (from_ord <> to_ord) * 1e4), 0) AS e4,
         coalesce(sum(pixels) FILTER (label IS NOT NULL), 0) AS labelled
  FROM sums LEFT JOIN split_lookup USING (code) LEFT JOIN code_pairs USING (code)
  GROUP BY ALL
), figures AS (
  SELECT unit_id, edition, early_year, late_year, sum(e4) AS change,
         count(*) FILTER (e4 > 0 AND severity = 'invalid') AS n_invalid,
         count(*) FILTER (e4 > 0 AND severity = 'unlikely') AS n_unlikely,
         sum(labelled) / 4046.86e0 AS total_acres
  FROM cells GROUP BY ALL
)
SELECT unit_id, edition, early_year, late_year,
       unit_id IN (SELECT unit_id FROM rat_fixes) AS refreshed,
       change / 1e4 AS change_acres, n_invalid, n_unlikely, total_acres,
       (max(change) FILTER (edition = '2024ed') OVER period
        - max(change) FILTER (edition = '2022ed') OVER period) / 1e4 AS diff_acres
FROM figures
WINDOW period AS (PARTITION BY unit_id, early_year, late_year)
