-- with: sent_lookups
WITH sent AS (
  SELECT file_path, code, label AS sent_label, true AS is_sent FROM sent_lookups WHERE status = 'ok'
), approved AS (
  SELECT file_path, code, label AS approved_label, true AS is_approved
  FROM (SELECT DISTINCT file_path FROM sent), change_lookup
), usage AS (
  SELECT code, count(DISTINCT unit_id) AS n, sum(pixel_count) AS pixels FROM rat_rows GROUP BY code
)
SELECT file_path, code,
       CASE WHEN is_approved IS NULL THEN 'added'
            WHEN is_sent IS NULL THEN 'removed'
            WHEN sent_label IS DISTINCT FROM approved_label THEN 'relabelled' END AS kind,
       approved_label, sent_label, coalesce(n, 0) AS n_units,
       coalesce(pixels, 0) / 4046.86e0 AS acres
FROM sent FULL JOIN approved USING (file_path, code) LEFT JOIN usage USING (code)
WHERE kind IS NOT NULL
