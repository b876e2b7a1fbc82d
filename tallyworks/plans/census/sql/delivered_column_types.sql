-- The narrowest type that holds all values of each delivered column.
WITH header AS (
    SELECT unnest(range(1, 10))::INTEGER AS position,
           unnest(['COD_SECCION', 'DESC_DISTRITO', 'COD_BARRIO', 'DESC_BARRIO', 'COD_EDAD_INT', 'ESPANOLESHOMBRES',
                   'ESPANOLESMUJERES', 'EXTRANJEROSHOMBRES', 'EXTRANJEROSMUJERES']) AS column_name
),
fields AS (
    SELECT generate_subscripts(texts, 1) AS position, unnest(texts) AS field, unnest(numbers) AS number
    FROM {{delivered_fields}}
)
SELECT position, column_name,
       CASE count(field)
           WHEN 0 THEN 'string'
           WHEN count(try_cast(number AS INTEGER)) THEN 'int'
           WHEN count(try_cast(number AS BIGINT)) THEN 'bigint'
           WHEN count(*) FILTER (regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'double'
           ELSE 'string'
       END AS data_type
FROM header LEFT JOIN fields USING (position)
GROUP BY position, column_name
