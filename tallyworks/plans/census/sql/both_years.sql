-- The rows of last year's census and of this year's delivery.
SELECT *, 'before' AS side FROM {{census_residents}}
UNION ALL
SELECT *, 'after' FROM {{delivered_residents}}
