-- The codes whose label names two configured classes.
-- with: split_lookup, class_pairs
SELECT code, p.*
FROM split_lookup JOIN class_pairs p ON from_name = early_class AND to_name = end_class
