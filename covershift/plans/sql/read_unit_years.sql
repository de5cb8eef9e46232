-- with: csv_records
SELECT file_path, line_no, unit_id, y[1] AS t1, y[2] AS t2, y[3] AS t3,
       CASE WHEN unit_id = '' THEN 'no_county'
            WHEN t1 IS NULL OR t2 IS NULL OR (t3 IS NULL AND sent[3] <> '') THEN 'bad_year'
            WHEN t1 >= t2 OR t2 >= t3 THEN 'years_out_of_order' END AS reason
FROM (
  SELECT file_path, line_no, coalesce(fields[list_position(header, 'co_fips')], '') AS unit_id,
         [coalesce(fields[list_position(header, t)], '') FOR t IN ['T1', 'T2', 'T3']] AS sent,
         [try_cast(regexp_extract(s, '^ *([1-9]\d{3})(\.0*)? *$', 1) AS INT) FOR s IN sent] AS y
  FROM csv_records
  WHERE starts_with(file_path, 'dates/') AND line_no > 0 AND header @> ['co_fips', 'T1', 'T2', 'T3']
)
