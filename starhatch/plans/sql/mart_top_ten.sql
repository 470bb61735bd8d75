WITH entries AS (
    SELECT dimension AS mart, id, name, creature_count AS value FROM holder_counts WHERE creature_count > 0
    UNION ALL
    SELECT 'rating', creature_id, name, rating
    FROM fact_ratings LEFT JOIN dimension_names ON dimension = 'creature' AND id = creature_id
    WHERE creature_id IS NOT NULL AND rating IS NOT NULL
)
SELECT mart, CAST(row_number() OVER (PARTITION BY mart ORDER BY value DESC, id NULLS LAST) AS INT) AS position,
    id, name, value, format('{:,}', value) AS display
FROM entries
QUALIFY position <= 10
