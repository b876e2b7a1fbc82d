-- Resources ranked by bytes, with their own and cumulative share.
SELECT resource, bytes,
       row_number() OVER ranking AS position,
       bytes / nullif(sum(bytes) OVER (), 0) AS share,
       sum(bytes) OVER ranking / nullif(sum(bytes) OVER (), 0) AS cumulative_share
FROM (
    SELECT resource, sum(CASE WHEN size > 0 THEN size ELSE 0 END)::BIGINT AS bytes
    FROM {{accepted_requests}}
    GROUP BY resource
)
WINDOW ranking AS (ORDER BY bytes DESC, resource)
