SELECT url, body_id AS generation_id, doc ->> '$.name' AS name,
    [{
        id: TRY_CAST(regexp_extract(e ->> '$.url', '(?:^|/)([0-9]{1,18})/[^/]*$', 1) AS BIGINT),
        name: e ->> '$.name'
    } FOR e IN json_extract(doc, '$.creature_species[*]')] AS species,
    response_id
FROM parsed_responses
WHERE outcome = 'ok' AND route = 'generation'
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, response_id DESC) = 1
