SELECT id AS move_id, name AS move_name, creature_count,
    lag(creature_count) OVER ranking - creature_count AS next_diff,
    creature_count - lead(creature_count) OVER ranking AS prev_diff
FROM holder_counts
WHERE dimension = 'move'
WINDOW ranking AS (ORDER BY creature_count DESC, id NULLS LAST)
QUALIFY creature_count > 0
