SELECT review_id, r.tile_id, r.unit_id, reviewed_at, fix_id,
       (epoch_us(issued_at) - epoch_us(reviewed_at)) // 1000000 AS wait_seconds
FROM flag_reviews r
LEFT JOIN rat_fixes f
  ON f.tile_id = r.tile_id AND f.unit_id = r.unit_id AND f.edition = r.edition
 AND f.early_year = r.early_year AND f.late_year = r.late_year
 AND epoch_us(issued_at) - epoch_us(reviewed_at) BETWEEN 0 AND 720 * 3600e6
WHERE lower(trim(verdict, ' ')) = 'error'
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY issued_at, fix_id) = 1
