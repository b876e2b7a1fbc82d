-- The fewest moves from the home page to each page, by breadth-first search.
WITH RECURSIVE links AS MATERIALIZED (SELECT from_page, to_page FROM {{page_transitions}}),
reached(page, depth) USING KEY (page) AS (
    SELECT '/', 0
    UNION ALL
    SELECT DISTINCT to_page, depth + 1
    FROM reached JOIN links ON from_page = page
    WHERE to_page NOT IN (SELECT page FROM recurring.reached)
)
SELECT page, depth
FROM (SELECT from_page AS page FROM links UNION SELECT to_page FROM links) LEFT JOIN reached USING (page)
