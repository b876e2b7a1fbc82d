-- Every census row that has both names beside the Spanish men of its area.
SELECT * FROM {{rows_with_area_total}} WHERE desc_distrito IS NOT NULL AND desc_barrio IS NOT NULL
