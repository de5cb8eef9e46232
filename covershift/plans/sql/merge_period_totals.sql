-- with: dated_pixels
SELECT unit_id, edition, label, land_cover, coalesce(sum(pixels), 0) / 4046.86e0 AS acres
FROM (SELECT DISTINCT unit_id, edition, label FROM dated_pixels)
JOIN (SELECT DISTINCT unit_id, edition, land_cover FROM dated_pixels) USING (unit_id, edition)
LEFT JOIN dated_pixels USING (unit_id, edition, label, land_cover)
GROUP BY ALL
