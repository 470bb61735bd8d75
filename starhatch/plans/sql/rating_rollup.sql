WITH members AS (
    SELECT 'type_generation' AS grain, type_id, generation_id, creature_id FROM fact_table
    UNION SELECT 'type', type_id, NULL, creature_id FROM fact_table
    UNION SELECT 'generation', NULL, generation_id, creature_id FROM fact_table
    UNION SELECT 'all', NULL, NULL, creature_id FROM fact_table
)
SELECT grain, type_id, generation_id, count(*) AS creatures, count(rating) AS rated, avg(rating) AS avg_rating,
    min(rating) AS min_rating, max(rating) AS max_rating
FROM members JOIN fact_ratings USING (creature_id)
GROUP BY ALL
