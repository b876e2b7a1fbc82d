-- The ten sections of each district with the highest foreign share.
SELECT desc_distrito,
       (row_number() OVER (PARTITION BY desc_distrito ORDER BY n_foreign / people DESC, cod_seccion))::INTEGER AS position,
       cod_seccion, people,
       n_foreign / people AS foreign_share,
       sum(n_foreign) OVER district / sum(people) OVER district AS district_share
FROM {{section_residents}}
WHERE people > 0
WINDOW district AS (PARTITION BY desc_distrito)
QUALIFY position <= 10
