SELECT CAST(fetched_at AS DATE) AS day, count(*) AS readings, min(announced) AS min_count, max(announced) AS max_count,
    last(announced ORDER BY fetched_at, listing_id) AS last_count,
    min_count <> max_count AS unstable
FROM parsed_listings
WHERE feed = 'generation' AND announced IS NOT NULL
GROUP BY day
