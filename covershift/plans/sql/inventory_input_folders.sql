SELECT if(len(names) > 1, names[1], NULL) AS edition, if(len(names) > 2, names[2], NULL) AS unit_id,
       count(*) AS n_files, count(*) FILTER (is_table) AS n_tables,
       count(*) FILTER (is_table AND size = 0) AS n_empty_tables, sum(size)::BIGINT AS n_bytes,
       true AS is_complete
FROM (
  SELECT string_split(file_path, '/') AS names, octet_length(content) AS size,
         ends_with(file_path, '.tif.vat.dbf') AS is_table
  FROM rat_files
)
GROUP BY 1, 2
