-- Every ordered pair of configured classes, with the rule in force for it, if any.
SELECT a.ord::INT AS from_ord, b.ord::INT AS to_ord, a.abbrev AS from_class, b.abbrev AS to_class,
       a.class_name AS from_name, b.class_name AS to_name, r.rule_no, r.severity, r.color_hex
FROM cover_classes a
CROSS JOIN cover_classes b
LEFT JOIN (
  SELECT * FROM transition_rules
  QUALIFY rule_no = max(rule_no) OVER (PARTITION BY from_name, to_name)
) r ON r.from_name = a.class_name AND r.to_name = b.class_name AND a.ord <> b.ord
