-- The nine traffic reports in one table.
WITH lines AS (SELECT *, hour("timestamp") AS hour FROM {{strict_lines}}),
entries(report, kept, item, number, measure) AS (
    SELECT 'protocols', NULL, protocol, NULL, count(*) FROM lines GROUP BY protocol
    UNION ALL SELECT 'statuses', NULL, status::TEXT, status, count(*) FROM lines GROUP BY status
    UNION ALL SELECT 'methods', NULL, method, NULL, count(*) FROM lines GROUP BY method
    UNION ALL SELECT 'resource_bytes', 1, resource, NULL, sum(size)::BIGINT FROM lines GROUP BY resource
    UNION ALL SELECT 'resource_hits', 1, resource, NULL, count(*) FROM lines GROUP BY resource
    UNION ALL SELECT 'days', 10, date, NULL, count(*) FROM lines GROUP BY date
    UNION ALL SELECT 'hosts', 20, host, NULL, count(*) FROM lines GROUP BY host
    UNION ALL SELECT 'hours', 10, hour::TEXT, hour, count(*) FROM lines GROUP BY hour
    UNION ALL SELECT 'daily_404', NULL, date, NULL, count(*) FROM lines WHERE status = 404 GROUP BY date
)
SELECT report,
       (row_number() OVER (
           PARTITION BY report ORDER BY measure DESC NULLS LAST, number NULLS FIRST, item NULLS FIRST
       ))::INTEGER AS position,
       item, measure
FROM entries
QUALIFY kept IS NULL OR position <= kept
