-- Traffic per kind of file.
SELECT CASE WHEN path LIKE '%/' THEN '(directory)'
            ELSE coalesce(nullif(lower(regexp_extract(path, '\.([^./]*)$', 1)), ''), '(none)')
       END AS file_type,
       count(*) AS hits,
       sum(size)::BIGINT AS bytes,
       count(*) FILTER (status BETWEEN 400 AND 599) AS errors,
       count(*) FILTER (status = 304) / count(*) AS cached_share
FROM (SELECT *, split_part(resource, '?', 1) AS path FROM {{accepted_requests}})
GROUP BY file_type
