WITH types AS (SELECT DISTINCT name AS type_name, creature_count FROM holder_counts WHERE dimension = 'type')
SELECT type_name, creature_count,
    (SELECT min(creature_count) FROM types WHERE creature_count > own.creature_count) - creature_count AS next_diff,
    creature_count - (SELECT max(creature_count) FROM types WHERE creature_count < own.creature_count) AS prev_diff
FROM types AS own
