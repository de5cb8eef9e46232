-- The early and late class of every labelled code. end_class is the early class if unchanged.
SELECT *, coalesce(late_class, early_class) AS end_class
FROM (
  SELECT code, label, line_no,
         CASE WHEN cut > 0 THEN left(label, cut - 1) ELSE label END AS early_class,
         CASE WHEN cut > 0 THEN substr(label, cut + 4) END AS late_class
  FROM (SELECT *, strpos(label, ' to ') AS cut FROM change_lookup WHERE label IS NOT NULL)
)
