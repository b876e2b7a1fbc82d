-- The neighbourhoods by code and name.
SELECT DISTINCT cod_barrio, desc_barrio
FROM {{trimmed_census}}
ORDER BY cod_barrio NULLS FIRST, desc_barrio NULLS FIRST
