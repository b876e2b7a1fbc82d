-- The growth of each area between the two years.
SELECT desc_distrito, desc_barrio,
       (sum(residents) FILTER (side = 'before'))::BIGINT AS people_before,
       (sum(residents) FILTER (side = 'after'))::BIGINT AS people_after,
       people_after - people_before AS growth,
       100 * growth / nullif(people_before, 0) AS growth_pct
FROM {{both_years}}
GROUP BY desc_distrito, desc_barrio
