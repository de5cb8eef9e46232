-- with: matrix_cells
SELECT r.rule_no, a.abbrev AS from_class, b.abbrev AS to_class, r.severity,
       CASE WHEN a.abbrev IS NULL OR b.abbrev IS NULL THEN 'unknown_class'
            WHEN r.rule_no < last_no THEN 'overridden'
            ELSE 'active' END AS status,
       count(e4) AS n_rasters, count(DISTINCT unit_id) AS n_units,
       coalesce(sum(e4), 0) / 1e4 AS acres, coalesce(max(e4), 0) / 1e4 AS max_acres
FROM (SELECT *, max(rule_no) OVER (PARTITION BY from_name, to_name) AS last_no FROM transition_rules) r
LEFT JOIN cover_classes a ON a.class_name = from_name
LEFT JOIN cover_classes b ON b.class_name = to_name
LEFT JOIN matrix_cells c ON c.rule_no = r.rule_no AND e4 > 0
GROUP BY ALL
