WITH newest AS (
    SELECT listing_id
    FROM parsed_listings
    WHERE doc IS NOT NULL AND run_id IS NOT NULL AND feed IN ('creature', 'generation')
    QUALIFY row_number() OVER (PARTITION BY run_id, feed ORDER BY fetched_at DESC, listing_id DESC) = 1
)
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY feed, entry_pos) AS position, feed, url
FROM listed_entries JOIN newest USING (listing_id)
WHERE url IS NOT NULL
