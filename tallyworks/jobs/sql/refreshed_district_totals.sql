-- The area totals once three districts come from the delivery.
SELECT desc_distrito, desc_barrio,
       sum(espanoleshombres)::BIGINT AS total_espanoleshombres,
       sum(espanolesmujeres)::BIGINT AS total_espanolesmujeres,
       sum(extranjeroshombres)::BIGINT AS total_extranjeroshombres,
       sum(extranjerosmujeres)::BIGINT AS total_extranjerosmujeres,
       count(*) AS n_rows
FROM (
    SELECT * FROM {{stored_census}} WHERE (desc_distrito IN ('BARAJAS', 'CENTRO', 'RETIRO')) IS NOT TRUE
    UNION ALL
    SELECT * FROM {{stored_delivery}} WHERE desc_distrito IN ('BARAJAS', 'CENTRO', 'RETIRO')
)
GROUP BY ALL
