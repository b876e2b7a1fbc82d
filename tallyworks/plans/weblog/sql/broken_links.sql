-- The history of each resource that gave a 404.
SELECT resource,
       count(*) FILTER (status = 404) AS errors,
       count(DISTINCT host) FILTER (status = 404) AS hosts,
       min("timestamp") FILTER (status = 404) AS first_error,
       max("timestamp") FILTER (status = 404) AS last_error,
       max("timestamp") FILTER (status BETWEEN 200 AND 399) AS last_ok
FROM {{accepted_requests}}
GROUP BY resource
HAVING errors > 0
