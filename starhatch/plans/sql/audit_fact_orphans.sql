WITH mentions AS (
    SELECT 'creature' AS dimension, creature_id AS id, creature_id FROM fact_table
    UNION ALL SELECT 'species', species_id, creature_id FROM fact_table
    UNION ALL SELECT 'move', move_id, creature_id FROM fact_table
    UNION ALL SELECT 'stat', stat_id, creature_id FROM fact_table
    UNION ALL SELECT 'type', unnest(list_distinct([type_id, past_type_id])), creature_id FROM fact_table
    UNION ALL
    SELECT 'generation', unnest(list_distinct([generation_id, past_types_generation_id])), creature_id FROM fact_table
), used AS (
    SELECT dimension, id, count(*) AS fact_rows, count(DISTINCT creature_id) AS creatures
    FROM mentions
    WHERE id IS NOT NULL
    GROUP BY ALL
)
SELECT dimension, id, 'missing' AS problem, fact_rows, creatures
FROM used ANTI JOIN dimension_names USING (dimension, id)
UNION ALL
SELECT dimension, id, 'unused', 0, 0 FROM dimension_names ANTI JOIN used USING (dimension, id)
