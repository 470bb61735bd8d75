WITH days AS (
    SELECT CAST(fetched_at AS DATE) AS day, last(announced ORDER BY fetched_at, listing_id) AS generation_count,
        count(*) AS readings, max(fetched_at) AS read_at
    FROM parsed_listings
    WHERE feed = 'generation' AND announced IS NOT NULL
    GROUP BY ALL
)
SELECT day, generation_count, readings,
    generation_count - lag(generation_count) OVER (ORDER BY day) AS change,
    CAST(day - lag(day) OVER (ORDER BY day) AS INT) AS days_since,
    '[' || strftime(read_at, '%d-%m-%Y %H:%M:%S') || ': INFO] Current number of generations is ' || generation_count
        AS line
FROM days
