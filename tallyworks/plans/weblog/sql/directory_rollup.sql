-- The traffic of each directory and all below it.
WITH paths AS (
    SELECT host, size, string_split(split_part(resource, '?', 1), '/') AS parts
    FROM {{accepted_requests}}
    WHERE resource LIKE '/%'
)
SELECT array_to_string(parts[:slashes], '/') || '/' AS directory,
       (slashes - 1)::INTEGER AS depth,
       count(*) AS hits,
       count(DISTINCT host) AS hosts,
       sum(size)::BIGINT AS bytes
FROM (SELECT *, unnest(range(1, len(parts))) AS slashes FROM paths)
GROUP BY directory, depth
