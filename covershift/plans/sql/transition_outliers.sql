-- with: raster_pair_pixels
WITH rates AS (
  SELECT *, ln(pixels / ((late_year - early_year)
         * sum(pixels) OVER (PARTITION BY unit_id, edition, early_year, late_year))) AS log_rate
  FROM raster_pair_pixels
), centred AS (
  SELECT *, median(log_rate) OVER peers AS peer_median, count(*) OVER peers AS n_peers
  FROM rates WHERE is_change
  WINDOW peers AS (PARTITION BY edition, from_ord, to_ord)
)
SELECT unit_id, edition, early_year, late_year, from_class, to_class, log_rate, peer_median, n_peers,
       0.6745 * (log_rate - peer_median) / nullif(
         median(abs(log_rate - peer_median)) OVER (PARTITION BY edition, from_ord, to_ord), 0
       ) AS score
FROM centred
QUALIFY n_peers >= 5 AND score > 3
