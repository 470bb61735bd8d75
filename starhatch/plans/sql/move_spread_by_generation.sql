SELECT move_id, generation_id, count(*) AS new_holders,
    CAST(sum(new_holders) OVER (PARTITION BY move_id ORDER BY generation_id) AS BIGINT) AS total_holders,
    min(generation_id) OVER (PARTITION BY move_id) AS debut_generation_id,
    rank() OVER (PARTITION BY generation_id ORDER BY new_holders DESC) AS generation_rank
FROM held_moves
JOIN (SELECT creature_id, min(generation_id) AS generation_id FROM fact_table GROUP BY ALL) USING (creature_id)
WHERE generation_id IS NOT NULL
GROUP BY move_id, generation_id
