-- with: file_reports, resolve_requested_units
SELECT * FROM file_reports
WHERE unit_id IN (SELECT unit_id FROM resolve_requested_units WHERE status = 'ok')
