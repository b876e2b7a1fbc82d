-- The seven strictly parsed fields of every log line.
SELECT line_id, host, "timestamp", method, resource, protocol, status, size
FROM {{strict_lines}}
