-- Each host's most requests within sixty seconds.
SELECT host, max(recent) AS peak_requests, first("timestamp" ORDER BY recent DESC, "timestamp") AS peak_end
FROM (
    SELECT host, "timestamp",
           count(*) OVER (PARTITION BY host ORDER BY "timestamp" RANGE INTERVAL 59 SECONDS PRECEDING) AS recent
    FROM {{timed_requests}}
)
GROUP BY host
