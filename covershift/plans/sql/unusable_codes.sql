-- with: code_pairs
SELECT edition, code,
       CASE WHEN line_no IS NULL THEN 'not_in_lookup'
            WHEN label IS NULL THEN 'no_label'
            ELSE 'class_not_configured' END AS reason,
       label, sum(n)::BIGINT AS n_rows, count(*) AS n_units, sum(px)::BIGINT AS pixels,
       first(unit_id ORDER BY px DESC, unit_id) AS top_unit
FROM (
  SELECT edition, code, unit_id, count(*) AS n, sum(coalesce(pixel_count, 0)) AS px
  FROM rat_rows ANTI JOIN code_pairs USING (code) WHERE code IS NOT NULL GROUP BY ALL
)
LEFT JOIN change_lookup USING (code)
GROUP BY ALL
