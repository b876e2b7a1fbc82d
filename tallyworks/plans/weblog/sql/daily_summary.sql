-- The key traffic figures of each day.
WITH requests AS (SELECT *, min(date) OVER (PARTITION BY host) AS first_date FROM {{timed_requests}}),
peaks AS (
    SELECT date, hour("timestamp")::INTEGER AS peak_hour
    FROM requests
    GROUP BY date, peak_hour
    QUALIFY row_number() OVER (PARTITION BY date ORDER BY count(*) DESC, peak_hour) = 1
)
SELECT date,
       count(*) AS requests,
       count(DISTINCT host) AS hosts,
       count(DISTINCT host) FILTER (date = first_date) AS new_hosts,
       count(DISTINCT resource) AS resources,
       sum(size)::BIGINT AS bytes,
       count(*) FILTER (status BETWEEN 400 AND 599) AS errors,
       peak_hour
FROM requests JOIN peaks USING (date)
GROUP BY date, peak_hour
