-- The sections and ages that differ between the two years.
WITH cells AS (
    SELECT side, cod_seccion, cod_edad_int, sum(residents)::BIGINT AS people,
           [sum(greatest(espanoleshombres, 0)), sum(greatest(espanolesmujeres, 0)),
            sum(greatest(extranjeroshombres, 0)), sum(greatest(extranjerosmujeres, 0))] AS counts
    FROM {{both_years}}
    WHERE cod_seccion IS NOT NULL AND cod_edad_int IS NOT NULL
    GROUP BY side, cod_seccion, cod_edad_int
)
SELECT cod_seccion, cod_edad_int,
       CASE WHEN b.people IS NULL THEN 'added' WHEN a.people IS NULL THEN 'removed' ELSE 'changed' END AS change,
       b.people AS people_before, a.people AS people_after
FROM (FROM cells WHERE side = 'before') b FULL JOIN (FROM cells WHERE side = 'after') a USING (cod_seccion, cod_edad_int)
WHERE b.counts IS DISTINCT FROM a.counts
