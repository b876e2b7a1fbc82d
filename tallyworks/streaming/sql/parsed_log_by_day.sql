-- Every parsed line with its day.
SELECT line_id, host, "timestamp", method, resource, protocol, status, size, date
FROM {{strict_lines}}
