WITH entries AS (
    SELECT *, logged_at - lag(logged_at) OVER (PARTITION BY run_id ORDER BY logged_at) > INTERVAL 5 MINUTE AS opens
    FROM log_lines
    WHERE logged_at IS NOT NULL
)
SELECT run_id, min(logged_at) AS session_start, max(logged_at) AS session_end, count(*) AS entries,
    count(*) FILTER (level IN ('ERROR', 'CRITICAL')) AS errors,
    bool_or(level = 'INFO' AND starts_with(message, 'Fetch ends')) AS finished
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY run_id ORDER BY logged_at) AS session_no FROM entries)
GROUP BY run_id, session_no
