SELECT run_id, line_no, logged_at, level, coalesce(log.message, line) AS message,
    TRY_CAST(regexp_extract(regexp_extract(log.message, '[0-9]+'), '^[0-9]{1,18}$') AS BIGINT) AS first_number,
    max(line_no) FILTER (logged_at IS NOT NULL) OVER (PARTITION BY run_id ORDER BY line_no) AS entry_line_no
FROM log_lines AS log
WHERE NOT regexp_full_match(line, ' *')
