-- The census with the residents of each row.
SELECT *,
       greatest(espanoleshombres, 0)::BIGINT + greatest(espanolesmujeres, 0) AS spaniards,
       greatest(extranjeroshombres, 0)::BIGINT + greatest(extranjerosmujeres, 0) AS foreigners,
       spaniards + foreigners AS residents
FROM {{trimmed_census}}
