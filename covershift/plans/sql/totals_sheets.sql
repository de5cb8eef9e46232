-- with: class_totals
WITH titled AS (
  SELECT unit_id, [
    format('{}_{:02d}{:02d}_{}ed', d[1], d[2] % 100, d[3] % 100, d[4])
    FOR d IN [[t1, t1, t2, 2022], [t1, t1, t2, 2024], [t2, t1, t2, 2022], [t2, t1, t2, 2024],
              [t2, t2, t3, 2024], [t3, t2, t3, 2024]]
  ] AS titles
  FROM mapped_years WHERE t1 < t2 AND t2 < t3
)
SELECT unit_id, land_cover, row_ord, array_to_string(list_sort(titles), ',') AS header,
       max(acres) FILTER (label = titles[1]) AS t1_p1_2022ed,
       max(acres) FILTER (label = titles[2]) AS t1_p1_2024ed,
       max(acres) FILTER (label = titles[3]) AS t2_p1_2022ed,
       max(acres) FILTER (label = titles[4]) AS t2_p1_2024ed,
       max(acres) FILTER (label = titles[5]) AS t2_p2_2024ed,
       max(acres) FILTER (label = titles[6]) AS t3_p2_2024ed
FROM class_totals JOIN titled USING (unit_id)
GROUP BY unit_id, land_cover, row_ord, titles
