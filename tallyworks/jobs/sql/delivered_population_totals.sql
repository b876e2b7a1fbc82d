-- The four counts of the delivered register per area, with every field trimmed before it is read.
SELECT fields[2] AS desc_distrito, fields[4] AS desc_barrio,
       sum(counts[1])::BIGINT AS total_espanoleshombres,
       sum(counts[2])::BIGINT AS total_espanolesmujeres,
       sum(counts[3])::BIGINT AS total_extranjeroshombres,
       sum(counts[4])::BIGINT AS total_extranjerosmujeres
FROM (
    SELECT [trim(field, ' ') FOR field IN texts] AS fields,
           [try_cast(regexp_extract(field, '^ *([+-]?\d+) *$', 1) AS BIGINT) FOR field IN texts[6:9]] AS counts
    FROM {{delivered_fields}}
)
GROUP BY ALL
