-- Mean age, median age and dependency ratio of each area.
SELECT desc_distrito, desc_barrio,
       sum(residents)::BIGINT AS people,
       sum(cod_edad_int * residents) / nullif(sum(residents), 0) AS mean_age,
       min(cod_edad_int) FILTER (everyone > 0 AND 2 * up_to_age >= everyone) AS median_age,
       100 * coalesce(sum(residents) FILTER (cod_edad_int NOT BETWEEN 16 AND 64), 0)
           / nullif(sum(residents) FILTER (cod_edad_int BETWEEN 16 AND 64), 0) AS dependency_pct
FROM (
    SELECT *, sum(residents) OVER (PARTITION BY desc_distrito, desc_barrio ORDER BY cod_edad_int) AS up_to_age,
           sum(residents) OVER (PARTITION BY desc_distrito, desc_barrio) AS everyone
    FROM {{census_residents}}
    WHERE cod_edad_int BETWEEN 0 AND 120
)
GROUP BY desc_distrito, desc_barrio
