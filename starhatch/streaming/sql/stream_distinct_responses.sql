SELECT first(response_id ORDER BY fetched_at, response_id) AS first_response_id, url,
    min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(*) AS sightings
FROM parsed_responses
WHERE outcome = 'ok'
GROUP BY url, body
