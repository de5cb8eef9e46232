-- Whether each listed county can be reviewed from its files.
-- with: expected_rasters, dbase_files
SELECT y.unit_id,
       CASE WHEN NOT coalesce(any_value(t1 < t2 AND t2 < t3), false) THEN 'bad_years'
            WHEN count(f.status) < 3 THEN 'missing_file'
            WHEN bool_or(f.status <> 'ok') THEN 'bad_file'
            ELSE 'done' END AS status
FROM mapped_years y
LEFT JOIN expected_rasters e USING (unit_id)
LEFT JOIN dbase_files f USING (file_path)
GROUP BY y.unit_id
