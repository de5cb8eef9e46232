-- The attribute rows whose code names two configured classes.
-- with: code_pairs
SELECT *, coalesce(pixel_count, 0) AS px, from_ord <> to_ord AS is_change
FROM rat_rows JOIN code_pairs USING (code)
