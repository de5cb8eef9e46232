-- with: classified_rows
SELECT unit_id, edition, early_year, late_year, from_class, to_class,
       count(DISTINCT code) AS n_codes, round(sum(px) / n_codes / 4046.86e0, 4) AS acres
FROM classified_rows WHERE pixel_count IS NOT NULL
GROUP BY unit_id, edition, early_year, late_year, from_class, to_class
