SELECT listed.listing_id, listed.url, listed.run_id,
    first(answer.response_id ORDER BY answer.fetched_at, answer.response_id) AS response_id,
    min(epoch_us(answer.fetched_at) - epoch_us(listed.fetched_at)) // 1000 AS delay_ms
FROM listed_entries AS listed
LEFT JOIN parsed_responses AS answer
    ON answer.outcome = 'ok' AND answer.run_id = listed.run_id AND answer.url = listed.url
    AND answer.fetched_at BETWEEN listed.fetched_at AND listed.fetched_at + INTERVAL 1 HOUR
WHERE listed.feed IN ('creature', 'generation') AND listed.run_id IS NOT NULL AND listed.url IS NOT NULL
GROUP BY ALL
