-- The usage profile of each host.
SELECT host,
       count(*) AS requests,
       count(*) FILTER (status = 404) AS errors_404,
       count(DISTINCT resource) AS resources,
       sum(size)::BIGINT AS bytes,
       min("timestamp") AS first_seen,
       max("timestamp") AS last_seen,
       count(DISTINCT date) AS active_days,
       first(resource ORDER BY hits DESC, resource) AS top_resource
FROM (SELECT *, count(*) OVER (PARTITION BY host, resource) AS hits FROM {{accepted_requests}})
GROUP BY host
