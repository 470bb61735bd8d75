WITH timeline AS (
    SELECT *, status IS DISTINCT FROM 200 AS failed,
        count(*) FILTER (status = 200) OVER (PARTITION BY url ORDER BY fetched_at DESC, response_id DESC)
            AS successes_to_come
    FROM (SELECT DISTINCT response_id, url, fetched_at, status FROM api_responses)
), outages AS (
    SELECT min(fetched_at) AS began_at, first(status ORDER BY fetched_at, response_id) AS first_status,
        count(*) FILTER (failed) AS failures, max(fetched_at) FILTER (NOT failed) AS recovered_at
    FROM timeline
    GROUP BY url, successes_to_come
    HAVING failures > 0
)
SELECT CAST(began_at AS DATE) AS day, first_status, count(*) AS outages, count(recovered_at) AS recovered,
    CAST(sum(failures) AS BIGINT) AS failures,
    max(epoch_us(recovered_at) - epoch_us(began_at)) // 1000 AS max_recovery_ms
FROM outages
GROUP BY ALL
