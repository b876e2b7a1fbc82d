-- The rows that the CSV export of the log must hold.
SELECT * EXCLUDE (line_id) FROM {{lenient_fields}}
