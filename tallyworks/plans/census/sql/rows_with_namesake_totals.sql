-- Every census row beside the Spanish men of each neighbourhood of its name.
SELECT c.*, g.desc_distrito AS desc_distrito_group, g.total_espanoleshombres
FROM {{trimmed_census}} c JOIN {{population_totals}} g ON c.desc_barrio = g.desc_barrio
