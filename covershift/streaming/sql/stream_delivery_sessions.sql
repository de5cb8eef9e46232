WITH moments AS (
  SELECT unit_id, edition, made_at, count(*) AS n, sum(coalesce(pixel_count, 0)) AS px,
         epoch_us(made_at) - epoch_us(lag(made_at) OVER (
           PARTITION BY unit_id, edition ORDER BY made_at)) AS pause
  FROM rat_rows GROUP BY unit_id, edition, made_at
), numbered AS (
  SELECT *, count(*) FILTER (pause > 6 * 3600e6)
              OVER (PARTITION BY unit_id, edition ORDER BY made_at) AS session_no
  FROM moments
)
SELECT unit_id, edition, min(made_at) AS started_at, max(made_at) AS ended_at,
       sum(n)::BIGINT AS n_rows, sum(px)::BIGINT AS pixels
FROM numbered GROUP BY unit_id, edition, session_no
