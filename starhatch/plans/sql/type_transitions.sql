WITH sets AS (
    SELECT list_distinct(list(past_type_id)) AS past, list_distinct(list(type_id)) AS present
    FROM fact_table
    WHERE creature_id IS NOT NULL
    GROUP BY creature_id
    HAVING count(past_type_id) > 0
), changes AS (
    SELECT [x FOR x IN past IF NOT list_contains(present, x)] AS losses,
        [x FOR x IN present IF NOT list_contains(past, x)] AS gains
    FROM sets
)
SELECT lost_type_id, gained_type_id, lost.name AS lost_name, gained.name AS gained_name, count(*) AS creatures
FROM changes
LEFT JOIN unnest(losses) AS l (lost_type_id) ON true
LEFT JOIN unnest(gains) AS g (gained_type_id) ON true
LEFT JOIN dimension_names AS lost ON lost.dimension = 'type' AND lost.id = lost_type_id
LEFT JOIN dimension_names AS gained ON gained.dimension = 'type' AND gained.id = gained_type_id
WHERE lost_type_id IS NOT NULL OR gained_type_id IS NOT NULL
GROUP BY ALL
