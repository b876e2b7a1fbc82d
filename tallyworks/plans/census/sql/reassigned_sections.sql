-- Sections whose main area differs between the two years, per pair of areas.
WITH homes AS (
    SELECT side, cod_seccion, desc_distrito, desc_barrio,
           sum(sum(residents)) OVER (PARTITION BY side, cod_seccion) AS people
    FROM {{both_years}}
    GROUP BY side, cod_seccion, desc_distrito, desc_barrio
    QUALIFY row_number() OVER (
        PARTITION BY side, cod_seccion
        ORDER BY count(*) DESC, desc_distrito NULLS FIRST, desc_barrio NULLS FIRST
    ) = 1
)
SELECT b.desc_distrito AS old_desc_distrito, b.desc_barrio AS old_desc_barrio,
       a.desc_distrito AS new_desc_distrito, a.desc_barrio AS new_desc_barrio,
       count(*) AS sections, sum(a.people)::BIGINT AS people
FROM homes b JOIN homes a ON a.cod_seccion = b.cod_seccion AND b.side = 'before' AND a.side = 'after'
WHERE a.desc_distrito IS DISTINCT FROM b.desc_distrito OR a.desc_barrio IS DISTINCT FROM b.desc_barrio
GROUP BY ALL
