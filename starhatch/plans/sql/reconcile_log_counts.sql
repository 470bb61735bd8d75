WITH claims AS (
    SELECT run_id, string_split(claim.url, '/')[-2] AS feed,
        arg_max(TRY_CAST(claim.number AS BIGINT), line_no) AS logged
    FROM (
        SELECT *, regexp_extract(message, '^Listed ([0-9]{1,18}) (?:urls|names) at ([^ ]*)', ['number', 'url']) AS claim
        FROM log_lines
    )
    WHERE level = 'INFO' AND contains(claim.url, '/')
    GROUP BY ALL
), answers AS (
    SELECT run_id, feed, len(list_distinct(json_extract_string(doc, '$.results[*].url'))) AS received
    FROM parsed_listings
    WHERE doc IS NOT NULL AND run_id IS NOT NULL AND feed IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, feed ORDER BY fetched_at DESC, listing_id DESC) = 1
)
SELECT run_id, feed, logged, received,
    CASE
        WHEN logged IS NULL THEN 'log_line_lost'
        WHEN received IS NULL THEN 'listing_lost'
        WHEN logged = received THEN 'match'
        ELSE 'mismatch'
    END AS verdict
FROM claims FULL JOIN answers USING (run_id, feed)
