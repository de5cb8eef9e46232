-- with: code_pairs
SELECT make_timestamp(epoch_us(made_at))::DATE AS made_on, unit_id[6:7] AS state, edition,
       count(*) AS n_rows, coalesce(sum(pixel_count), 0)::BIGINT AS pixels,
       coalesce(sum(pixel_count) FILTER (severity = 'invalid'), 0)::BIGINT AS invalid_pixels,
       coalesce(sum(pixel_count) FILTER (severity = 'unlikely'), 0)::BIGINT AS unlikely_pixels,
       (invalid_pixels + unlikely_pixels) / nullif(pixels, 0) AS suspicious_share
FROM rat_rows LEFT JOIN code_pairs USING (code)
GROUP BY made_on, state, edition
