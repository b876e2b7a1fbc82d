-- The census after the winning revision of each cell.
WITH winners AS (
    SELECT * FROM census_revisions
    WHERE cod_edad_int IS NOT NULL AND change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY cod_seccion, cod_edad_int ORDER BY issued_at DESC, revision_id DESC) = 1
)
SELECT * REPLACE (trim(desc_distrito, ' ') AS desc_distrito, trim(desc_barrio, ' ') AS desc_barrio)
FROM (
    SELECT * FROM census ANTI JOIN winners USING (cod_seccion, cod_edad_int)
    UNION ALL BY NAME
    SELECT * EXCLUDE (revision_id, issued_at, change_type) FROM winners WHERE change_type = 'upsert'
)
