-- The generation in which each creature got each current and past type.
SELECT creature_id, generation_id, type_id, CASE WHEN count(*) = 2 THEN 'both' ELSE min(source) END AS source
FROM (
    SELECT creature_id, if(past_type_id IS NULL, generation_id, past_types_generation_id + 1) AS generation_id, type_id,
        'current' AS source
    FROM fact_table
    UNION
    SELECT creature_id, generation_id, past_type_id, 'past'
    FROM fact_table
    WHERE past_type_id IS NOT NULL AND past_types_generation_id <> generation_id
)
GROUP BY creature_id, generation_id, type_id
