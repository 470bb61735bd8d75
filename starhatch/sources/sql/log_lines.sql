-- Each log line once. logged_at, level and message are null unless it is an entry.
SELECT run_id, line_no, line,
    try_strptime(parts.stamp, '%d-%m-%Y %H:%M:%S') AS logged_at,
    CASE WHEN logged_at IS NOT NULL THEN parts.level END AS level,
    CASE WHEN logged_at IS NOT NULL THEN parts.message END AS message
FROM (
    SELECT DISTINCT *,
        regexp_extract(line, '(?s)^\[(\d\d-\d\d-\d{4} \d\d:\d\d:\d\d): ([^\]]+)\] (.*)$', ['stamp', 'level', 'message'])
            AS parts
    FROM run_log
)
