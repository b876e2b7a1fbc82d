-- Repeated and late lines per log file.
WITH lines AS (
    SELECT log_file,
           row_number() OVER (PARTITION BY value ORDER BY log_file, line_id) AS delivery,
           CASE WHEN log_file NOT LIKE 'access-0000%'
                THEN try_cast(regexp_extract(log_file, '^access-(\d{4}-\d\d-\d\d)\.log$', 1) AS DATE) END AS file_day,
           file_day - "timestamp"::DATE AS days_late
    FROM {{strict_lines}}
)
SELECT log_file,
       count(*) AS n_lines,
       count(*) FILTER (delivery > 1) AS n_repeats,
       CASE WHEN file_day IS NOT NULL THEN count(*) FILTER (days_late > 0) END AS n_late,
       CASE WHEN file_day IS NOT NULL THEN coalesce(max(days_late) FILTER (days_late > 0), 0) END::INTEGER AS max_days_late
FROM lines
GROUP BY log_file, file_day
