SELECT type_id, generation_id, creature_id, name AS creature_name, rating,
    rank() OVER cell AS rank,
    max(rating) OVER cell - rating AS behind_best
FROM (SELECT DISTINCT type_id, generation_id, creature_id FROM fact_table)
JOIN fact_ratings USING (creature_id)
LEFT JOIN dimension_names ON dimension = 'creature' AND id = creature_id
WHERE type_id IS NOT NULL AND generation_id IS NOT NULL AND rating IS NOT NULL
WINDOW cell AS (PARTITION BY type_id, generation_id ORDER BY rating DESC)
QUALIFY rank <= 3
