-- Visits that begin and end on each page.
WITH views AS (
    SELECT page,
           coalesce(date_diff('second', lag("timestamp") OVER in_order, "timestamp") > 1800, true) AS enters,
           coalesce(date_diff('second', "timestamp", lead("timestamp") OVER in_order) > 1800, true) AS leaves
    FROM {{page_views}}
    WINDOW in_order AS (PARTITION BY host ORDER BY "timestamp", page)
)
SELECT page, count(*) AS views,
       count(*) FILTER (enters) AS entries,
       count(*) FILTER (leaves) AS exits,
       count(*) FILTER (enters AND leaves) AS bounces,
       bounces / nullif(entries, 0) AS bounce_rate,
       exits / count(*) AS exit_rate
FROM views
GROUP BY page
