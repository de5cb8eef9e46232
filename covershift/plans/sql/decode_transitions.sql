-- with: split_lookup
SELECT unit_id, edition, early_year, late_year, code, sum(pixel_count)::BIGINT AS pixel_count,
       sum(pixel_count) / 4046.86e0 AS acres, early_class, late_class,
       coalesce(a.abbrev, early_class) AS from_class, coalesce(b.abbrev, end_class) AS to_class
FROM rat_rows
LEFT JOIN split_lookup USING (code)
LEFT JOIN cover_classes a ON a.class_name = early_class
LEFT JOIN cover_classes b ON b.class_name = end_class
WHERE code IS NOT NULL
GROUP BY ALL
