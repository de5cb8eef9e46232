-- with: csv_records
WITH requests AS (
  SELECT *, coalesce(list_path <> '' AND column_name <> '', false) AS by_file FROM qa_requests
), ids AS (
  SELECT * FROM (
    SELECT request_id, fields[list_position(header, column_name)] AS unit_id
    FROM requests JOIN csv_records ON by_file AND file_path = list_path AND line_no > 0
    UNION
    SELECT request_id, unnest(string_split(unit_list, ',')) FROM requests WHERE NOT by_file
  )
  WHERE unit_id <> ''
)
SELECT request_id, ids.unit_id, if(y.unit_id IS NULL, 'unknown_unit', 'ok') AS status, t1, t2, t3
FROM ids LEFT JOIN mapped_years y ON y.unit_id = ids.unit_id
UNION ALL
SELECT request_id, '',
       CASE WHEN by_file AND f.file_path IS NULL THEN 'no_file'
            WHEN by_file AND list_position(h.header, column_name) IS NULL THEN 'no_column'
            ELSE 'no_units' END,
       NULL, NULL, NULL
FROM requests
LEFT JOIN csv_files f ON f.file_path = list_path
LEFT JOIN csv_records h ON h.file_path = list_path AND line_no = 0
WHERE request_id NOT IN (SELECT request_id FROM ids)
