-- Days against status classes.
SELECT date,
       count(*) FILTER (status // 100 = 2) AS n_2xx,
       count(*) FILTER (status // 100 = 3) AS n_3xx,
       count(*) FILTER (status // 100 = 4) AS n_4xx,
       count(*) FILTER (status // 100 = 5) AS n_5xx,
       count(*) - n_2xx - n_3xx - n_4xx - n_5xx AS n_other,
       100 * n_4xx / count(*) AS pct_4xx,
       100 * n_5xx / count(*) AS pct_5xx
FROM {{accepted_requests}}
GROUP BY date
