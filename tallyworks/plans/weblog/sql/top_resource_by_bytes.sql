-- The resource with the most bytes.
SELECT resource, sum(size)::BIGINT AS "totalSize"
FROM {{strict_lines}}
GROUP BY ALL
ORDER BY "totalSize" DESC NULLS LAST, resource NULLS FIRST
LIMIT 1
