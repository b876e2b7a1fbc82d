-- Each district's people by age over twenty years.
WITH RECURSIVE counted AS (
    SELECT * FROM {{both_years}} WHERE cod_edad_int BETWEEN 0 AND 100 AND desc_distrito IS NOT NULL
),
grid AS (
    SELECT desc_distrito, unnest(range(101))::INTEGER AS cod_edad_int
    FROM (SELECT DISTINCT desc_distrito FROM counted WHERE side = 'after')
),
cohorts AS (
    SELECT desc_distrito, cod_edad_int AS age,
           coalesce(sum(residents) FILTER (side = 'before'), 0)::DOUBLE AS earlier,
           coalesce(sum(residents) FILTER (side = 'after'), 0)::DOUBLE AS present
    FROM grid LEFT JOIN counted USING (desc_distrito, cod_edad_int)
    GROUP BY desc_distrito, cod_edad_int
),
rates AS MATERIALIZED (
    SELECT *, coalesce(present / nullif(CASE age
        WHEN 0 THEN sum(present) FILTER (age BETWEEN 15 AND 49) OVER (PARTITION BY desc_distrito)
        ELSE lag(earlier) OVER (PARTITION BY desc_distrito ORDER BY age) END, 0), 0) AS rate
    FROM cohorts
),
projected AS (
    SELECT desc_distrito, 0 AS year, age, present AS people FROM rates
    UNION ALL
    SELECT r.desc_distrito, year + 1, r.age, rate * CASE r.age
        WHEN 0 THEN sum(rate * people) FILTER (r.age BETWEEN 15 AND 49) OVER (PARTITION BY r.desc_distrito)
        ELSE people END
    FROM projected p JOIN rates r ON r.desc_distrito = p.desc_distrito AND r.age = (p.age + 1) % 101
    WHERE year < 20
)
SELECT * FROM projected WHERE year > 0
