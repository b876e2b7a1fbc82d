-- The resource with the most lines.
SELECT resource, count(*) AS count
FROM {{strict_lines}}
GROUP BY ALL
ORDER BY count DESC NULLS LAST, resource NULLS FIRST
LIMIT 1
