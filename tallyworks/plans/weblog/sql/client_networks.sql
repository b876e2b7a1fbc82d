-- Traffic per client domain or address block.
WITH hosts AS (
    SELECT translate(host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name, size,
           CASE WHEN contains(name, ':') THEN 'ipv6' WHEN regexp_full_match(name, '\d+(\.\d+){3}') THEN 'ipv4'
                ELSE 'name' END AS kind
    FROM {{accepted_requests}}
)
SELECT kind,
       CASE kind WHEN 'ipv6' THEN regexp_extract(name, '^[^:]*:[^:]*')
                 WHEN 'ipv4' THEN regexp_extract(name, '^\d+\.\d+')
                 ELSE regexp_extract(name, '([^.]*\.)?[^.]*$') END AS network,
       count(*) AS requests, count(DISTINCT name) AS hosts, sum(size)::BIGINT AS bytes,
       count(*) / (SELECT count(*) FROM hosts) AS share
FROM hosts
GROUP BY kind, network
