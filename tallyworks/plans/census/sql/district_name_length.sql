-- Every census row with the length of its district's name.
SELECT *, length(desc_distrito)::INTEGER AS longitud FROM {{trimmed_census}}
