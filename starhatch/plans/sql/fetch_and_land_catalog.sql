WITH answers AS (
    SELECT url, last(body_id ORDER BY fetched_at, response_id) AS body_id
    FROM parsed_responses
    WHERE outcome = 'ok'
    GROUP BY url
), urls AS (
    SELECT DISTINCT feed, url, if(feed IN ('type', 'move'), id, body_id) AS id
    FROM listed_entries LEFT JOIN answers USING (url)
)
SELECT feed, count(url) AS listed, count(id) AS landed, listed - landed AS missing, count(DISTINCT id) AS ids
FROM (VALUES ('creature'), ('generation'), ('type'), ('move')) AS feeds (feed) LEFT JOIN urls USING (feed)
GROUP BY feed
