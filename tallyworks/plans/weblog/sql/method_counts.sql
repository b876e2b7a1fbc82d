-- Lines per method.
SELECT method, count(*) AS count
FROM {{strict_lines}}
GROUP BY ALL
ORDER BY count DESC NULLS LAST, method NULLS FIRST
