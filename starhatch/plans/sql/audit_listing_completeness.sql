SELECT listing_id, feed, announced, len(results) AS entries,
    CASE WHEN doc IS NOT NULL THEN coalesce(ids, 0) END AS distinct_ids,
    CASE
        WHEN doc IS NULL THEN 'failed'
        WHEN announced IS NULL THEN 'no_count'
        WHEN distinct_ids < announced THEN 'short'
        WHEN entries > announced THEN 'surplus'
        ELSE 'complete'
    END AS verdict
FROM parsed_listings
LEFT JOIN (SELECT listing_id, count(DISTINCT id) AS ids FROM listed_entries GROUP BY ALL) USING (listing_id)
