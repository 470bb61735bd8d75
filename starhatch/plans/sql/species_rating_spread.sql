WITH members AS (
    SELECT DISTINCT species_id, creature_id FROM fact_table WHERE species_id IS NOT NULL
), move_counts AS (
    SELECT species_id, count(DISTINCT move_id) AS moves
    FROM members LEFT JOIN held_moves USING (creature_id)
    GROUP BY species_id
)
SELECT species_id, name AS species_name, count(*) AS creatures, moves,
    min(rating) AS min_rating, median(rating) AS median_rating, max(rating) AS max_rating,
    first(creature_id ORDER BY rating DESC, creature_id) FILTER (rating IS NOT NULL) AS best_creature_id
FROM members
JOIN fact_ratings USING (creature_id)
JOIN move_counts USING (species_id)
LEFT JOIN dimension_names ON dimension = 'species' AND id = species_id
GROUP BY ALL
