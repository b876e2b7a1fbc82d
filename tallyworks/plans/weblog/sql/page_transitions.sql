-- Moves from page to page.
SELECT previous_page AS from_page, page AS to_page, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY previous_page) AS share
FROM {{page_views}}
WHERE page <> previous_page AND pause <= 1800
GROUP BY previous_page, page
