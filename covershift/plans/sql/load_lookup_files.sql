-- with: sent_lookups
SELECT file_path, line_no, code,
       CASE WHEN cut > 0 THEN left(label, cut - 1) ELSE label END AS early_class,
       CASE WHEN cut > 0 THEN substr(label, cut + 4) END AS late_class,
       status
FROM (SELECT *, strpos(label, ' to ') AS cut FROM sent_lookups)
