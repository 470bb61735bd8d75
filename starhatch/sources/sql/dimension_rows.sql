-- The rows of all six dimensions.
SELECT 'creature' AS dimension, creature_id AS id, creature_name AS name FROM dim_creature
UNION ALL SELECT 'species', * FROM dim_species
UNION ALL SELECT 'generation', * FROM dim_generation
UNION ALL SELECT 'type', * FROM dim_type
UNION ALL SELECT 'move', * FROM dim_move
UNION ALL SELECT 'stat', * FROM dim_stat
