-- Residents per section, nationality and age band, with counts from 1 to 4 and their cover withheld.
WITH counts AS (
    SELECT cod_seccion, least(cod_edad_int // 5 * 5, 100) AS age_from, unnest(['spanish', 'spanish', 'foreign', 'foreign']) AS nationality,
           unnest([espanoleshombres, espanolesmujeres, extranjeroshombres, extranjerosmujeres]) AS counted
    FROM census
    WHERE cod_edad_int BETWEEN 0 AND 120
),
cells AS (SELECT cod_seccion, nationality, age_from, sum(greatest(counted, 0))::BIGINT AS n FROM counts GROUP BY ALL)
SELECT cod_seccion, nationality, age_from,
       CASE WHEN n BETWEEN 1 AND 4 THEN 'primary'
            WHEN n > 4 AND count(*) FILTER (n BETWEEN 1 AND 4) OVER whole = 1
                 AND row_number() OVER (whole ORDER BY n <= 4, n, age_from) = 1 THEN 'secondary'
            ELSE 'published' END AS status,
       CASE WHEN status = 'published' THEN n END AS people,
       CASE WHEN max(n) OVER whole NOT BETWEEN 1 AND 4 THEN sum(n) OVER whole END::BIGINT AS group_total
FROM cells
WINDOW whole AS (PARTITION BY cod_seccion, nationality)
