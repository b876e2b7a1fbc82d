-- Pairs of pages that share many visits.
WITH moments AS (
    SELECT host, "timestamp", count(*) FILTER (max(pause) > 1800) OVER (PARTITION BY host ORDER BY "timestamp") AS visit
    FROM {{page_views}}
    GROUP BY host, "timestamp"
),
held AS (SELECT DISTINCT host, visit, page FROM {{page_views}} JOIN moments USING (host, "timestamp")),
pages AS (SELECT page, count(*) AS n FROM held GROUP BY page),
pairs AS (
    SELECT a.page, b.page AS other_page, count(*) AS visits, (SELECT count(DISTINCT (host, visit)) FROM held) AS total
    FROM held a JOIN held b USING (host, visit)
    WHERE a.page <> b.page
    GROUP BY a.page, b.page
)
SELECT pairs.page, other_page, visits, visits / total AS support, visits / own.n AS confidence,
       confidence / (other.n / total) AS lift
FROM pairs JOIN pages own USING (page) JOIN pages other ON other.page = other_page
WHERE visits >= 5 AND 1000 * visits >= total
