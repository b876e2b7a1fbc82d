-- The index of dissimilarity of each district.
SELECT desc_distrito, count(*) AS sections, sum(abs(of_foreigners - of_spaniards)) / 2 AS dissimilarity
FROM (
    SELECT desc_distrito,
           n_foreign / nullif(sum(n_foreign) OVER (PARTITION BY desc_distrito), 0) AS of_foreigners,
           n_spanish / nullif(sum(n_spanish) OVER (PARTITION BY desc_distrito), 0) AS of_spaniards
    FROM {{section_residents}}
)
GROUP BY desc_distrito
