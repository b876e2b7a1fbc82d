-- One-hour windows that start at every quarter hour.
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS requests,
       count(*) FILTER (status = 404) AS errors_404,
       count(*) FILTER (status BETWEEN 500 AND 599) AS errors_5xx,
       sum(size)::BIGINT AS bytes
FROM (
    SELECT status, size, time_bucket(INTERVAL 15 MINUTES, "timestamp") - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM {{timed_requests}}
)
GROUP BY window_start
