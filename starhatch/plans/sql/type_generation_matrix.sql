WITH kept AS (
    SELECT creature_id, types.name AS type_name, generations.name AS generation_name
    FROM dated_types
    JOIN dimension_names AS types ON types.dimension = 'type' AND types.id = type_id
    JOIN dimension_names AS generations ON generations.dimension = 'generation' AND generations.id = generation_id
), headers AS (
    SELECT name AS generation_name, CAST(row_number() OVER (ORDER BY min(id)) AS INT) AS position
    FROM dimension_names
    WHERE dimension = 'generation' AND name IS NOT NULL
    GROUP BY name
)
SELECT type_name, headers.generation_name, position,
    count(creature_id) FILTER (kept.generation_name = headers.generation_name) AS creature_count
FROM kept, headers
GROUP BY ALL
