-- The four counts per district and neighbourhood after all revisions.
SELECT desc_distrito, desc_barrio,
       sum(espanoleshombres)::BIGINT AS total_espanoleshombres,
       sum(espanolesmujeres)::BIGINT AS total_espanolesmujeres,
       sum(extranjeroshombres)::BIGINT AS total_extranjeroshombres,
       sum(extranjerosmujeres)::BIGINT AS total_extranjerosmujeres
FROM {{revised_census}}
GROUP BY ALL
