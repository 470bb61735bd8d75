WITH held AS (
    SELECT creature_id, unnest(if(len(type_ids) > 0, type_ids, [NULL])) AS held_id FROM staged_creatures WHERE age = 1
), types AS (
    SELECT id AS type_id, name AS type_name, count(creature_id) AS creature_count
    FROM held FULL JOIN (FROM staged_names WHERE dimension = 'type') ON id = held_id
    GROUP BY ALL
)
SELECT *,
    (SELECT min(creature_count) FROM types WHERE creature_count > own.creature_count) - creature_count AS next_diff,
    creature_count - (SELECT max(creature_count) FROM types WHERE creature_count < own.creature_count) AS prev_diff
FROM types AS own
