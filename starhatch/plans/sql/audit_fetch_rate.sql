WITH loads AS (
    SELECT *,
        count(*) OVER (PARTITION BY run_id ORDER BY epoch_us(fetched_at) RANGE 999999 PRECEDING) AS request_load
    FROM (SELECT DISTINCT response_id, run_id, fetched_at, status FROM api_responses WHERE run_id IS NOT NULL)
)
SELECT run_id, count(*) AS requests, max(request_load) AS peak_load,
    first(fetched_at ORDER BY request_load DESC, fetched_at) AS peak_at,
    count(*) FILTER (request_load > 10) AS over_limit,
    count(*) FILTER (status = 429) AS throttled
FROM loads
GROUP BY run_id
