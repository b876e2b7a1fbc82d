-- The census as partition folders give it back.
SELECT * REPLACE (nullif(desc_distrito, '') AS desc_distrito, nullif(desc_barrio, '') AS desc_barrio)
FROM {{trimmed_census}}
