-- The census with trimmed names.
SELECT * REPLACE (trim(desc_distrito, ' ') AS desc_distrito, trim(desc_barrio, ' ') AS desc_barrio)
FROM census
