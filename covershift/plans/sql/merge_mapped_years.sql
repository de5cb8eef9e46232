-- with: read_unit_years
WITH winners AS (
  SELECT unit_id, file_path, [t1, t2, t3] AS y
  FROM read_unit_years JOIN csv_files USING (file_path)
  WHERE reason IS NULL
  QUALIFY row_number() OVER (
    PARTITION BY unit_id ORDER BY modified_at DESC, file_path DESC, line_no DESC) = 1
)
SELECT coalesce(m.unit_id, w.unit_id) AS unit_id,
       if(y IS NULL, m.t1, y[1]) AS t1, if(y IS NULL, m.t2, y[2]) AS t2,
       if(y IS NULL, m.t3, y[3]) AS t3,
       CASE WHEN m.unit_id IS NULL THEN 'inserted'
            WHEN y IS NOT NULL AND y IS DISTINCT FROM [m.t1, m.t2, m.t3] THEN 'updated'
            ELSE 'unchanged' END AS action,
       file_path AS source_path
FROM mapped_years m FULL JOIN winners w ON w.unit_id = m.unit_id
