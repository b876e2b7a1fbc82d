-- Hosts by the week in which they first came and the weeks in which they were active.
WITH weeks AS (
    SELECT host, date_trunc('week', "timestamp")::DATE AS week, min(week) OVER (PARTITION BY host) AS cohort
    FROM {{timed_requests}}
),
cohorts AS (SELECT cohort, count(DISTINCT host) AS members FROM weeks GROUP BY cohort)
SELECT cohort::TEXT AS first_week, ((week - cohort) // 7)::INTEGER AS weeks_later,
       count(DISTINCT host) AS hosts, hosts / any_value(members) AS retention
FROM weeks JOIN cohorts USING (cohort)
GROUP BY first_week, weeks_later
