-- The ten days with the most lines.
SELECT date, count(*) AS count
FROM {{strict_lines}}
GROUP BY ALL
ORDER BY count DESC NULLS LAST, date NULLS FIRST
LIMIT 10
