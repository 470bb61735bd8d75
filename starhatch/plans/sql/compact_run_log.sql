SELECT row_number() OVER (ORDER BY logged_at, run_id, line_no) AS position, run_id, line_no, level, line
FROM log_lines AS log
WHERE level IN ('INFO', 'WARNING', 'ERROR', 'CRITICAL')
    AND NOT EXISTS (
        FROM run_log AS above
        WHERE above.run_id = log.run_id AND above.line_no = log.line_no - 1 AND above.line = log.line
    )
