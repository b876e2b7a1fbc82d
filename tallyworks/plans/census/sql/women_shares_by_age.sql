-- The three districts' percentages of each age. Going through text rounds the shortest decimal form, as Spark does.
SELECT * EXCLUDE (total),
       round(("CENTRO" / total * 100)::TEXT::DECIMAL(38, 20), 2)::DOUBLE AS "MUJERES_CENTRO",
       round(("BARAJAS" / total * 100)::TEXT::DECIMAL(38, 20), 2)::DOUBLE AS "MUJERES_BARAJAS",
       round(("RETIRO" / total * 100)::TEXT::DECIMAL(38, 20), 2)::DOUBLE AS "MUJERES_RETIRO"
FROM (SELECT *, nullif("CENTRO" + "BARAJAS" + "RETIRO", 0) AS total FROM {{women_by_age}})
