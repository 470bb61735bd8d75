WITH answers AS (
    SELECT delivery, response_id, url, fetched_at,
        CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN body END AS doc,
        CASE
            WHEN contains(url, '/v2/creature/') THEN 'creature'
            WHEN contains(url, '/v2/generation/') THEN 'generation'
        END AS feed,
        TRY_CAST(regexp_extract(doc ->> '$.id', '^[0-9]{1,18}$') AS BIGINT) AS id
    FROM (SELECT 1 AS delivery, * FROM api_responses UNION SELECT 2, * FROM later_responses)
    WHERE status = 200 AND url IN (SELECT url FROM listed_entries WHERE feed IN ('creature', 'generation'))
), per_url AS (
    SELECT * FROM answers WHERE feed IS NOT NULL AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY delivery, url ORDER BY fetched_at DESC, response_id DESC) = 1
), landed AS (
    SELECT delivery, feed, id, doc ->> '$.name' AS name, [
        len([link FOR link IN links IF regexp_matches(link, '(?:^|/)[0-9]{1,18}/[^/]*$')])
        FOR links IN [
            json_extract_string(doc, '$.moves[*].move.url'), json_extract_string(doc, '$.types[*].type.url'),
            json_extract_string(doc, '$.stats[*].stat.url'), json_extract_string(doc, '$.creature_species[*].url')
        ]
    ] AS linked
    FROM per_url
    QUALIFY feed = 'generation'
        OR row_number() OVER (PARTITION BY delivery, feed, id ORDER BY fetched_at DESC, response_id DESC) = 1
    UNION ALL
    SELECT 1, feed, id, name, NULL
    FROM listed_entries
    WHERE feed IN ('type', 'move') AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed, id ORDER BY fetched_at DESC, listing_id DESC, entry_pos DESC) = 1
)
SELECT delivery, feed, id, count(*) AS records, min(name) AS name,
    CAST(sum(if(feed = 'creature', linked[1], 0)) AS BIGINT) AS moves,
    CAST(sum(if(feed = 'creature', linked[2], 0)) AS BIGINT) AS types,
    CAST(sum(if(feed = 'creature', linked[3], 0)) AS BIGINT) AS stats,
    CAST(sum(if(feed = 'generation', linked[4], 0)) AS BIGINT) AS species
FROM landed
GROUP BY ALL
