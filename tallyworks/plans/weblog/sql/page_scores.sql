-- Each page's PageRank after twenty steps.
WITH RECURSIVE links AS MATERIALIZED (SELECT * FROM {{page_transitions}}),
pages AS MATERIALIZED (
    SELECT page, page NOT IN (SELECT from_page FROM links) AS is_dead_end, count(*) OVER () AS n
    FROM (SELECT from_page AS page FROM links UNION SELECT to_page FROM links)
),
scores AS (
    SELECT 0 AS step, page, is_dead_end, n, 1 / n AS score FROM pages
    UNION ALL
    SELECT step + 1, page, is_dead_end, n,
           0.15::DOUBLE / n + 0.85 * (coalesce(inflow, 0) + sum(if(is_dead_end, score, 0)) OVER () / n)
    FROM scores LEFT JOIN (
        SELECT to_page, sum(score * share) AS inflow FROM scores JOIN links ON from_page = page GROUP BY to_page
    ) ON to_page = page
    WHERE step < 20
)
SELECT page, score FROM scores WHERE step = 20
