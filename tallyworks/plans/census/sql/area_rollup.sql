-- People and foreigners of the city and its districts, neighbourhoods and sections.
SELECT CASE grouping(desc_distrito, desc_barrio, cod_seccion)
           WHEN 7 THEN 'city' WHEN 3 THEN 'district' WHEN 1 THEN 'neighbourhood' ELSE 'section'
       END AS level,
       desc_distrito, desc_barrio, cod_seccion,
       sum(residents)::BIGINT AS people,
       sum(c.foreigners)::BIGINT AS foreigners,
       100 * sum(c.foreigners) / nullif(sum(residents), 0) AS foreign_pct
FROM {{census_residents}} c
GROUP BY ROLLUP (desc_distrito, desc_barrio, cod_seccion)
HAVING count(*) > 0
