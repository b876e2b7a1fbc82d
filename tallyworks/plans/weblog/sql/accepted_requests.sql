-- The well-formed log lines.
SELECT * FROM {{strict_lines}} WHERE accepted
