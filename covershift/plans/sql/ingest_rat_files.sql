-- with: dbase_records
SELECT unit_id, edition, early_year, late_year, record_no, code, pixel_count
FROM dbase_records WHERE NOT deleted
