-- with: pixel_transitions, class_pairs
WITH readings AS (
  SELECT design, unit_id, x, y, map_year, abbrev AS seen
  FROM (
    SELECT * FROM ground_points
    QUALIFY row_number() OVER (
      PARTITION BY design, unit_id, x, y, map_year ORDER BY seen_at DESC, point_id DESC) = 1
  ) JOIN cover_classes ON seen_class = class_name
), sites AS (
  SELECT edition, a.design, [from_class, to_class] AS mapped, [a.seen, b.seen] AS seen
  FROM pixel_transitions p JOIN readings a USING (unit_id, x, y)
  JOIN readings b USING (design, unit_id, x, y)
  WHERE a.map_year = early_year AND b.map_year = late_year
), judged AS (
  SELECT edition, design, from_class, to_class, severity,
         mapped = [from_class, to_class] AS is_mapped, seen = [from_class, to_class] AS is_seen,
         mapped[1] = seen[1] AS early_ok, mapped[2] = seen[2] AS late_ok,
         mapped[1] = mapped[2] AS unchanged
  FROM sites JOIN class_pairs ON [from_class, to_class] IN (mapped, seen) AND from_ord <> to_ord
)
SELECT edition, design, from_class, to_class, severity, count(*) FILTER (is_mapped) AS n_mapped,
       count(*) FILTER (is_mapped AND early_ok AND late_ok) AS n_real,
       count(*) FILTER (is_mapped AND NOT early_ok AND late_ok) AS n_early_wrong,
       count(*) FILTER (is_mapped AND early_ok AND NOT late_ok) AS n_late_wrong,
       count(*) FILTER (is_mapped AND NOT early_ok AND NOT late_ok) AS n_both_wrong,
       count(*) FILTER (is_seen) AS n_seen, count(*) FILTER (is_seen AND unchanged) AS n_missed,
       n_real / nullif(n_mapped, 0) AS real_share, n_missed / nullif(n_seen, 0) AS missed_share
FROM judged GROUP BY edition, design, from_class, to_class, severity
