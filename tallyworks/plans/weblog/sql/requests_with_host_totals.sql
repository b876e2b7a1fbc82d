-- Every line beside the totals of its host.
SELECT line_id, host, size,
       count(*) OVER (PARTITION BY host) AS host_requests,
       (sum(size) OVER (PARTITION BY host))::BIGINT AS host_bytes,
       100 * size::DOUBLE / nullif(host_bytes, 0) AS byte_pct
FROM {{strict_lines}}
