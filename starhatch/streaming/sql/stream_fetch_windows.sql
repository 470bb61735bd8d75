SELECT time_bucket(INTERVAL 5 MINUTE, fetched_at) - to_minutes(shift) AS window_start,
    coalesce(responses.route, 'other') AS route,
    count(*) AS requests,
    count(*) FILTER (status IS DISTINCT FROM 200) AS errors,
    errors / requests AS error_share,
    CAST(coalesce(sum(strlen(body)), 0) AS BIGINT) AS body_bytes
FROM (SELECT *, unnest([0, 5]) AS shift FROM parsed_responses) AS responses
GROUP BY 1, 2
