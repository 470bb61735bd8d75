WITH held AS (
    SELECT creature_id, unnest(if(len(move_ids) > 0, move_ids, [NULL])) AS held_id FROM staged_creatures WHERE age = 1
)
SELECT id AS move_id, name AS move_name, count(creature_id) AS creature_count,
    lag(creature_count) OVER ranking - creature_count AS next_diff,
    creature_count - lead(creature_count) OVER ranking AS prev_diff
FROM held FULL JOIN (FROM staged_names WHERE dimension = 'move') ON id = held_id
GROUP BY id, name
WINDOW ranking AS (ORDER BY creature_count DESC, id NULLS LAST)
QUALIFY creature_count > 0
