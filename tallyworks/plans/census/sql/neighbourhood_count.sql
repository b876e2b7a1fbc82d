-- The number of neighbourhood names.
SELECT count(DISTINCT desc_barrio) AS n_neighbourhoods FROM {{trimmed_census}}
