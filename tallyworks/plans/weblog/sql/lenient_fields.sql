-- The seven fields of every log line, each searched on its own.
SELECT line_id,
       regexp_extract(value, '^([^\s\v]+) ', 1) AS host,
       CASE WHEN regexp_full_match(time_text, '\d\d/[A-Za-z]{3}/\d{4}:\d\d:\d\d:\d\d') AND time_text NOT LIKE '%/0000:%'
            THEN try_strptime(time_text, '%d/%b/%Y:%H:%M:%S') END AS "timestamp",
       regexp_extract(value, '"([^\s\v]+) ', 1) AS method,
       regexp_extract(value, '"[^\s\v]+ ([^\s\v]+)', 1) AS resource,
       regexp_extract(value, '([^\s\v]*)" ', 1) AS protocol,
       try_cast(regexp_extract(value, ' (\d{3}) ', 1) AS INTEGER) AS status,
       try_cast(regexp_extract(value, ' ([+-]?\d+)$', 1) AS INTEGER) AS size
FROM (SELECT *, regexp_extract(value, '\[([\w:/]+)[\s\v]-\d{4}\]', 1) AS time_text FROM access_log)
