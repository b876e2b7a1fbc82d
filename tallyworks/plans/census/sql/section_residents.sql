-- The residents of each section of a district.
SELECT desc_distrito, cod_seccion,
       sum(residents)::BIGINT AS people, sum(foreigners) AS n_foreign, sum(spaniards) AS n_spanish
FROM {{census_residents}}
GROUP BY ALL
