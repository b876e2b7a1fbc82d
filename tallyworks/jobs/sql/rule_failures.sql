-- Delivered lines that break each rule.
WITH lines AS (
    SELECT *, [espanoleshombres, espanolesmujeres, extranjeroshombres, extranjerosmujeres] AS counts,
           count(*) OVER (PARTITION BY cod_seccion, cod_edad_int) AS in_cell
    FROM {{delivered_lines}}
),
totals AS (
    SELECT count(*) AS n_checked,
           count(*) FILTER (n_fields <> 9) AS field_count,
           count(*) FILTER (cod_seccion IS NULL) AS missing_section,
           count(*) FILTER (coalesce(trim(desc_distrito, ' '), '') IN ('', '0')
                            OR coalesce(trim(desc_barrio, ' '), '') IN ('', '0')) AS missing_name,
           count(*) FILTER (coalesce(cod_edad_int, -1) NOT BETWEEN 0 AND 120) AS bad_age,
           count(*) FILTER (list_count(counts) < 4) AS missing_count,
           count(*) FILTER (list_min(counts) < 0) AS negative_count,
           count(*) FILTER (cod_seccion IS NOT NULL AND cod_edad_int IS NOT NULL AND in_cell > 1) AS repeated_cell
    FROM lines
)
SELECT rule, n_failed, n_checked
FROM (UNPIVOT totals ON COLUMNS(* EXCLUDE (n_checked)) INTO NAME rule VALUE n_failed)
