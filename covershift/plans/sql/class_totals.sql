-- with: dated_pixels
SELECT unit_id, label, land_cover,
       dense_rank() OVER (
         PARTITION BY unit_id ORDER BY land_cover = 'Total Acres', land_cover)::INT AS row_ord,
       dense_rank() OVER (PARTITION BY unit_id ORDER BY label)::INT AS col_ord,
       coalesce(sum(pixels), 0) / 4046.86e0 AS acres
FROM (SELECT DISTINCT unit_id, label FROM dated_pixels)
JOIN (SELECT DISTINCT unit_id, land_cover FROM dated_pixels) USING (unit_id)
LEFT JOIN dated_pixels USING (unit_id, label, land_cover)
GROUP BY unit_id, label, land_cover
