-- Spanish women by age in three districts.
SELECT cod_edad_int,
       (sum(espanolesmujeres) FILTER (desc_distrito = 'BARAJAS'))::BIGINT AS "BARAJAS",
       (sum(espanolesmujeres) FILTER (desc_distrito = 'CENTRO'))::BIGINT AS "CENTRO",
       (sum(espanolesmujeres) FILTER (desc_distrito = 'RETIRO'))::BIGINT AS "RETIRO"
FROM {{trimmed_census}}
WHERE desc_distrito IN ('BARAJAS', 'CENTRO', 'RETIRO')
GROUP BY cod_edad_int
ORDER BY cod_edad_int NULLS FIRST
