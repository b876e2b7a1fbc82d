-- Lines with status 404 per day.
SELECT date, count(*) AS errors
FROM {{strict_lines}}
WHERE status = 404
GROUP BY ALL
ORDER BY errors DESC NULLS LAST, date NULLS FIRST
