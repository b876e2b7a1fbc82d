-- Each valid revision with the period in which it was its cell's latest.
SELECT revision_id, change_type, cod_seccion, trim(desc_distrito, ' ') AS desc_distrito,
       cod_barrio, trim(desc_barrio, ' ') AS desc_barrio, cod_edad_int,
       espanoleshombres, espanolesmujeres, extranjeroshombres, extranjerosmujeres,
       issued_at AS valid_from,
       lead(issued_at) OVER (PARTITION BY cod_seccion, cod_edad_int ORDER BY issued_at, revision_id) AS valid_to
FROM (SELECT DISTINCT * FROM census_revisions)
WHERE cod_edad_int IS NOT NULL AND change_type IN ('upsert', 'delete')
