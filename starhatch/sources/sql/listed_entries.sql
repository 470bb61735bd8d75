-- One row per entry of a usable list answer.
SELECT listing_id, run_id, feed, fetched_at, entry_pos,
    entry ->> '$.name' AS name,
    entry ->> '$.url' AS url,
    TRY_CAST(regexp_extract(entry ->> '$.url', '(?:^|/)([0-9]{1,18})/[^/]*$', 1) AS BIGINT) AS id
FROM (
    SELECT listing_id, run_id, feed, fetched_at, unnest(results) AS entry, generate_subscripts(results, 1) AS entry_pos
    FROM parsed_listings
)
