-- Every census row beside the Spanish men of its area.
SELECT *, (sum(espanoleshombres) OVER (PARTITION BY desc_distrito, desc_barrio))::BIGINT AS total_espanoleshombres
FROM {{trimmed_census}}
