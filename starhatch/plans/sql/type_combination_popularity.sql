WITH combinations AS (
    SELECT type_ids, count(*) AS creature_count
    FROM (
        SELECT list_sort(list_distinct(list(type_id))) AS type_ids
        FROM fact_table
        WHERE creature_id IS NOT NULL
        GROUP BY creature_id
    )
    GROUP BY type_ids
)
SELECT type_ids, creature_count, dense_rank() OVER (ORDER BY creature_count DESC) AS level,
    (SELECT min(creature_count) FROM combinations WHERE creature_count > own.creature_count) - creature_count
        AS next_diff,
    creature_count - (SELECT max(creature_count) FROM combinations WHERE creature_count < own.creature_count)
        AS prev_diff
FROM combinations AS own
