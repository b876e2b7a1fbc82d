-- The most sessions open at once on each day. A peak begins where a session or a day does.
WITH visits AS MATERIALIZED (SELECT * FROM {{sessions}}),
moments AS (
    SELECT session_start AS moment FROM visits
    UNION
    SELECT unnest(generate_series(date_trunc('day', session_start), session_end, INTERVAL 1 DAY)) FROM visits
),
loads AS (
    SELECT moment, count(*) AS open_sessions
    FROM moments JOIN visits ON moment BETWEEN session_start AND session_end
    GROUP BY moment
)
SELECT strftime(moment, '%Y-%m-%d') AS date,
       max(open_sessions) AS peak_sessions,
       first(moment ORDER BY open_sessions DESC, moment) AS peak_at
FROM loads
GROUP BY date
