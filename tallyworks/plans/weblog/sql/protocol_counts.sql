-- Lines per protocol.
SELECT protocol, count(*) AS count
FROM {{strict_lines}}
GROUP BY ALL
ORDER BY count DESC NULLS LAST, protocol NULLS FIRST
