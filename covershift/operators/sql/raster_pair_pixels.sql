-- The pixels of each class pair that has any, per raster.
-- with: classified_rows
SELECT unit_id, edition, early_year, late_year, from_ord, to_ord, from_class, to_class,
       is_change, sum(px)::BIGINT AS pixels
FROM classified_rows GROUP BY ALL HAVING sum(px) > 0
