-- The ten hours of the day with the most lines.
SELECT hour("timestamp")::INTEGER AS hour, count(*) AS count
FROM {{strict_lines}}
GROUP BY ALL
ORDER BY count DESC NULLS LAST, hour NULLS FIRST
LIMIT 10
