-- with: code_pairs
SELECT unit_id, edition, early_year, late_year,
       coalesce(sum(pixel_count) FILTER (label IS NULL), 0)::BIGINT AS unknown_pixels,
       coalesce(sum(pixel_count) FILTER (label IS NOT NULL AND from_ord IS NULL), 0)::BIGINT
         AS outside_pixels,
       coalesce(sum(pixel_count) FILTER (from_ord = to_ord), 0)::BIGINT AS unchanged_pixels,
       coalesce(sum(pixel_count) FILTER (from_ord <> to_ord), 0)::BIGINT AS changed_pixels,
       unknown_pixels + outside_pixels + unchanged_pixels + changed_pixels AS total_pixels,
       (unknown_pixels + outside_pixels) / nullif(total_pixels, 0) AS dropped_share
FROM rat_rows LEFT JOIN change_lookup USING (code) LEFT JOIN code_pairs USING (code)
GROUP BY unit_id, edition, early_year, late_year
