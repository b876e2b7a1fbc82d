-- Every log line with its strictly parsed fields and its day. RE2 leaves the vertical tab out of \s.
SELECT line_id, log_file, value,
       f.host <> '' AS accepted,
       f.host AS host,
       CASE WHEN regexp_full_match(f.time, '\d\d/[A-Za-z]{3}/\d{4}:\d\d:\d\d:\d\d') AND f.time NOT LIKE '%/0000:%'
            THEN try_strptime(f.time, '%d/%b/%Y:%H:%M:%S') END AS "timestamp",
       strftime("timestamp", '%Y-%m-%d') AS date,
       coalesce(nullif(f.method, ''), 'Unknown') AS method,
       f.resource AS resource,
       CASE f.protocol WHEN '' THEN 'Unknown' WHEN 'HTTP/V1.0' THEN 'HTTP/1.0' ELSE f.protocol END AS protocol,
       try_cast(f.status AS INTEGER) AS status,
       CASE WHEN regexp_full_match(f.size, '[+-]?\d+') THEN try_cast(f.size AS INTEGER) END AS size
FROM (
    SELECT *, regexp_extract(
        value,
        '^([^\s\v]+) [^\s\v]+ [^\s\v]+ \[([\w:/]+)[\s\v]-\d{4}\] "([^\s\v]+) ([^\s\v]+) (\w+/[^\s\v]*)" (\d{3}) ([^\s\v]+)$',
        ['host', 'time', 'method', 'resource', 'protocol', 'status', 'size']) AS f
    FROM access_log
)
