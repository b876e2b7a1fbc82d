-- Lines per log file and outcome of the load.
SELECT log_file,
       CASE WHEN trim(value, ' ') = '' THEN 'blank' WHEN NOT accepted THEN 'malformed'
            WHEN "timestamp" IS NULL THEN 'bad_time' ELSE 'loaded' END AS outcome,
       count(*) AS n_lines
FROM {{strict_lines}}
GROUP BY ALL
