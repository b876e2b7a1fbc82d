-- Lines per status.
SELECT status, count(*) AS count
FROM {{strict_lines}}
GROUP BY ALL
ORDER BY count DESC NULLS LAST, status NULLS FIRST
