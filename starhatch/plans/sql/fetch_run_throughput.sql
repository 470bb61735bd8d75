WITH marked AS (
    SELECT *,
        if(level = 'INFO', TRY_CAST(regexp_extract(message, '^Fetch begins for ([0-9]{1,18}) urls', 1) AS BIGINT), NULL)
            AS announced,
        level = 'INFO' AND starts_with(message, 'Fetch ends') AS ends
    FROM log_lines
)
SELECT run_id,
    arg_min(logged_at, line_no) FILTER (announced IS NOT NULL) AS began_at,
    arg_max(logged_at, line_no) FILTER (ends) AS ended_at,
    arg_min(announced, line_no) FILTER (announced IS NOT NULL) AS urls,
    date_diff('second', began_at, ended_at) AS seconds,
    CASE WHEN seconds > 0 THEN urls / seconds END AS urls_per_second,
    count(*) FILTER (level = 'WARNING') AS warnings,
    count(*) FILTER (level IN ('ERROR', 'CRITICAL')) AS errors,
    ended_at IS NOT NULL AS finished
FROM marked
GROUP BY run_id
