-- The creatures of each type and each move; null and unknown ids share one row per dimension.
SELECT dimension, names.id, names.name, count(creature_id) AS creature_count
FROM (
    SELECT 'type' AS dimension, type_id AS id, creature_id FROM fact_table
    UNION
    SELECT 'move', move_id, creature_id FROM fact_table
) FULL JOIN (SELECT * FROM dimension_names WHERE dimension IN ('type', 'move')) AS names USING (dimension, id)
GROUP BY ALL
