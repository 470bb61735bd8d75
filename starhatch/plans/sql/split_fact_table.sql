SELECT *
FROM (
    SELECT 'stat' AS bridge, creature_id AS owner_id, stat_id AS member_id, stat_value AS detail FROM fact_table
    UNION SELECT 'past_type', creature_id, past_type_id, past_types_generation_id FROM fact_table
    UNION SELECT 'type', creature_id, type_id, NULL FROM fact_table
    UNION SELECT 'move', creature_id, move_id, NULL FROM fact_table
    UNION SELECT 'species', creature_id, species_id, NULL FROM fact_table
    UNION SELECT 'generation', species_id, generation_id, NULL FROM fact_table
)
WHERE owner_id IS NOT NULL
QUALIFY member_id IS NOT NULL OR (bridge = 'species' AND count(*) OVER (PARTITION BY bridge, owner_id) = 1)
