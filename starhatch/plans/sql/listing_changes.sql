WITH crawls AS (
    SELECT listing_id, feed, fetched_at, regexp_extract(url, '\?([^#]*)', 1) AS parameters,
        TRY_CAST(regexp_extract(parameters, '(?:^|&)section=([0-9]{1,18})(?:&|$)', 1) AS BIGINT) AS section
    FROM parsed_listings
    WHERE doc IS NOT NULL AND run_id IS NOT NULL AND feed IS NOT NULL AND section IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed, section, run_id ORDER BY fetched_at DESC, listing_id DESC) = 1
), pairs AS (
    SELECT *, lag(listing_id) OVER (PARTITION BY feed, section ORDER BY fetched_at, listing_id) AS earlier_id
    FROM crawls
    QUALIFY earlier_id IS NOT NULL
), contents AS (
    SELECT listing_id AS listed_in, id, min(name) AS name FROM listed_entries WHERE id IS NOT NULL GROUP BY ALL
)
SELECT listing_id, id, feed, section,
    CASE WHEN count(*) = 2 THEN 'renamed' WHEN min(listed_in) = listing_id THEN 'added' ELSE 'removed' END AS change,
    min(name) FILTER (listed_in = earlier_id) AS old_name,
    min(name) FILTER (listed_in = listing_id) AS new_name
FROM pairs JOIN contents ON listed_in IN (listing_id, earlier_id)
GROUP BY listing_id, id, feed, section
HAVING count(*) = 1 OR old_name IS DISTINCT FROM new_name
