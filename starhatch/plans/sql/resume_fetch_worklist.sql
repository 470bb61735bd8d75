WITH work AS (
    SELECT DISTINCT run_id, url
    FROM listed_entries
    WHERE feed IN ('creature', 'generation') AND run_id IS NOT NULL AND url IS NOT NULL
)
SELECT run_id, url,
    count(response_id) AS attempts,
    last(status ORDER BY fetched_at, response_id) AS last_status,
    url IN (SELECT url FROM parsed_responses WHERE outcome = 'ok') AS fetched_elsewhere
FROM work LEFT JOIN parsed_responses USING (run_id, url)
GROUP BY run_id, url
HAVING count(*) FILTER (outcome = 'ok') = 0
