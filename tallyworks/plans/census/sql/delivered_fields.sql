-- The fields of each delivered data line as a list of texts, and again with only the whole numbers kept.
WITH split AS (
    SELECT regexp_extract_all(value || ';', '("[^"]*"|[^;]*);', 1) AS raw
    FROM census_lines
    WHERE trim(value, ' ') <> ''
      AND value <> 'COD_SECCION;DESC_DISTRITO;COD_BARRIO;DESC_BARRIO;COD_EDAD_INT;ESPANOLESHOMBRES;ESPANOLESMUJERES;EXTRANJEROSHOMBRES;EXTRANJEROSMUJERES'
)
SELECT [CASE field WHEN '' THEN NULL WHEN '""' THEN '0' ELSE trim(field, '"') END FOR field IN raw] AS texts,
       [CASE WHEN regexp_full_match(field, '[+-]?\d+') THEN field END FOR field IN texts] AS numbers
FROM split
