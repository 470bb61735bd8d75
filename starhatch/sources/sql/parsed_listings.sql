-- Each list answer once. doc is its body if the status is 200 and the body is a JSON object.
SELECT *,
    string_split(url, '/')[-2] AS feed,
    TRY_CAST(regexp_extract(doc ->> '$.count', '^[0-9]{1,18}$') AS BIGINT) AS announced,
    doc -> '$.results[*]' AS results
FROM (
    SELECT DISTINCT *,
        CASE WHEN status = 200 AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN body END AS doc
    FROM api_listings
)
