-- The twenty hosts with the most lines.
SELECT host, count(*) AS count
FROM {{strict_lines}}
GROUP BY ALL
ORDER BY count DESC NULLS LAST, host NULLS FIRST
LIMIT 20
