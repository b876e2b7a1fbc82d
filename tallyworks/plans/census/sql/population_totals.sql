-- The four counts per district and neighbourhood.
SELECT desc_distrito, desc_barrio,
       sum(espanoleshombres)::BIGINT AS total_espanoleshombres,
       sum(espanolesmujeres)::BIGINT AS total_espanolesmujeres,
       sum(extranjeroshombres)::BIGINT AS total_extranjeroshombres,
       sum(extranjerosmujeres)::BIGINT AS total_extranjerosmujeres
FROM {{trimmed_census}}
GROUP BY ALL
ORDER BY total_extranjerosmujeres DESC NULLS LAST, total_extranjeroshombres DESC NULLS LAST,
         desc_distrito NULLS FIRST, desc_barrio NULLS FIRST
