-- Which creature has which move.
SELECT DISTINCT creature_id, move_id FROM fact_table WHERE creature_id IS NOT NULL AND move_id IS NOT NULL
