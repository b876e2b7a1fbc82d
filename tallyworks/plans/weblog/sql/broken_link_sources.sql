-- Each resource that gave a 404, by the page that its host had last viewed within half an hour.
WITH views AS (SELECT host, "timestamp", max(page) AS page FROM {{page_views}} GROUP BY ALL),
errors AS (SELECT * FROM {{timed_requests}} WHERE status = 404)
SELECT resource,
       CASE WHEN date_diff('second', v."timestamp", e."timestamp") <= 1800 THEN page END AS source_page,
       count(*) AS errors,
       count(DISTINCT e.host) AS hosts
FROM errors e ASOF LEFT JOIN views v ON e.host = v.host AND e."timestamp" >= v."timestamp"
GROUP BY resource, source_page
