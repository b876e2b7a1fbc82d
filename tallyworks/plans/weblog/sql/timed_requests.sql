-- The well-formed log lines that have a real time.
SELECT * FROM {{strict_lines}} WHERE "timestamp" IS NOT NULL
