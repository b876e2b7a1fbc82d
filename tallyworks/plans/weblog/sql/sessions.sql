-- Each host's visits, ended by more than 1,800 seconds of silence.
WITH pauses AS (
    SELECT host, "timestamp", size,
           date_diff('second', lag("timestamp") OVER (PARTITION BY host ORDER BY "timestamp"), "timestamp") AS pause
    FROM {{timed_requests}}
)
SELECT host, min("timestamp") AS session_start, max("timestamp") AS session_end,
       count(*) AS requests, sum(size)::BIGINT AS bytes
FROM (SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY host ORDER BY "timestamp") AS visit FROM pauses)
GROUP BY host, visit
