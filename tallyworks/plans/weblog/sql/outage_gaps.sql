-- Silences of more than ten minutes.
SELECT lag("timestamp") OVER (ORDER BY "timestamp") AS gap_start,
       "timestamp" AS gap_end,
       date_diff('second', gap_start, gap_end) AS seconds
FROM {{timed_requests}}
QUALIFY seconds > 600
