-- People per district, five-year band, nationality and sex.
WITH counts AS (
    SELECT desc_distrito, least(cod_edad_int // 5 * 5, 100) AS age_from,
           unnest(['spanish', 'spanish', 'foreign', 'foreign']) AS nationality,
           unnest(['men', 'women', 'men', 'women']) AS sex,
           unnest([espanoleshombres, espanolesmujeres, extranjeroshombres, extranjerosmujeres]) AS counted
    FROM {{trimmed_census}}
    WHERE cod_edad_int BETWEEN 0 AND 120
)
SELECT *, 100 * people / nullif(sum(people) OVER (PARTITION BY desc_distrito), 0) AS pct
FROM (SELECT desc_distrito, age_from, nationality, sex, sum(greatest(counted, 0))::BIGINT AS people FROM counts GROUP BY ALL)
