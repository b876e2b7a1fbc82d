-- The delivered register, typed.
SELECT * EXCLUDE (n_fields) FROM {{delivered_lines}}
