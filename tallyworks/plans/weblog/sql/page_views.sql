-- Each page view, with its host's view before it and the seconds since that one.
SELECT host, "timestamp", page,
       lag(page) OVER in_order AS previous_page,
       date_diff('second', lag("timestamp") OVER in_order, "timestamp") AS pause
FROM (SELECT *, split_part(resource, '?', 1) AS page FROM {{timed_requests}})
WHERE method = 'GET' AND status IN (200, 304) AND (page LIKE '%/' OR page LIKE '%.html' OR page LIKE '%.htm')
WINDOW in_order AS (PARTITION BY host ORDER BY "timestamp", page)
