WITH used AS (
    SELECT 'creature' AS dimension, creature_id AS id FROM fact_table
    UNION SELECT 'species', species_id FROM fact_table
    UNION SELECT 'move', move_id FROM fact_table
    UNION SELECT 'stat', stat_id FROM fact_table
    UNION SELECT 'type', unnest([type_id, past_type_id]) FROM fact_table
    UNION SELECT 'generation', unnest([generation_id, past_types_generation_id]) FROM fact_table
)
SELECT dimension, id, min(name) AS name, if(count(*) > 1, 'merged', 'kept') AS action
FROM dimension_rows
WHERE id IS NOT NULL
GROUP BY dimension, id
UNION ALL
SELECT dimension, id, NULL, 'inferred' FROM used ANTI JOIN dimension_rows USING (dimension, id) WHERE id IS NOT NULL
