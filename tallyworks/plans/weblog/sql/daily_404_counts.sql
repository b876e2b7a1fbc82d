-- Lines with status 404 per day, as day and count.
SELECT date AS day, errors AS count FROM {{daily_404_errors}}
