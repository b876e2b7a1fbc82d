-- Each delivered data line as a typed row, with its number of fields.
SELECT try_cast(numbers[1] AS BIGINT) AS cod_seccion,
       texts[2] AS desc_distrito,
       try_cast(numbers[3] AS INTEGER) AS cod_barrio,
       texts[4] AS desc_barrio,
       try_cast(numbers[5] AS INTEGER) AS cod_edad_int,
       try_cast(numbers[6] AS INTEGER) AS espanoleshombres,
       try_cast(numbers[7] AS INTEGER) AS espanolesmujeres,
       try_cast(numbers[8] AS INTEGER) AS extranjeroshombres,
       try_cast(numbers[9] AS INTEGER) AS extranjerosmujeres,
       len(texts) AS n_fields
FROM {{delivered_fields}}
