-- The ten most requested resources of each day.
SELECT date,
       (row_number() OVER (PARTITION BY date ORDER BY hits DESC, resource))::INTEGER AS position,
       resource, hits,
       hits / sum(hits) OVER (PARTITION BY date) AS share
FROM (SELECT date, resource, count(*) AS hits FROM {{timed_requests}} GROUP BY ALL)
QUALIFY position <= 10
