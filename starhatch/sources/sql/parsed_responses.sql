-- Each record answer once, with its route and what became of it.
SELECT *,
    CASE
        WHEN contains(url, '/v2/creature/') THEN 'creature'
        WHEN contains(url, '/v2/generation/') THEN 'generation'
    END AS route,
    TRY_CAST(regexp_extract(doc ->> '$.id', '^[0-9]{1,18}$') AS BIGINT) AS body_id,
    CASE
        WHEN route IS NULL THEN 'unrouted'
        WHEN status IS NULL THEN 'no_answer'
        WHEN status <> 200 THEN 'http_error'
        WHEN doc IS NULL THEN 'bad_body'
        WHEN body_id IS NULL THEN 'bad_id'
        ELSE 'ok'
    END AS outcome
FROM (SELECT DISTINCT *, CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN body END AS doc FROM api_responses)
