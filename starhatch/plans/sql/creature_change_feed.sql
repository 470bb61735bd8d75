WITH staged AS (
    SELECT creature_id, move_ids, type_ids,
        (SELECT CAST(sum(detail) AS BIGINT) FROM staged_bridges WHERE bridge = 'stat' AND owner_id = creature_id)
            AS new_rating
    FROM staged_creatures
    WHERE age = 1
), loaded AS (
    SELECT creature_id,
        list_sort(list_distinct(list(move_id))) AS old_moves,
        list_sort(list_distinct(list(type_id))) AS old_types,
        CAST(list_sum([pair[2] FOR pair IN list(DISTINCT [stat_id, stat_value]) IF pair[1] IS NOT NULL]) AS BIGINT)
            AS old_rating
    FROM fact_table
    GROUP BY creature_id
)
SELECT creature_id,
    CASE
        WHEN old_moves IS NULL THEN 'new'
        WHEN old_moves = move_ids AND old_types = type_ids AND old_rating IS NOT DISTINCT FROM new_rating THEN 'same'
        ELSE 'changed'
    END AS change,
    [x FOR x IN move_ids IF NOT list_contains(coalesce(old_moves, []), x)] AS moves_added,
    [x FOR x IN coalesce(old_moves, []) IF NOT list_contains(move_ids, x)] AS moves_removed,
    [x FOR x IN type_ids IF NOT list_contains(coalesce(old_types, []), x)] AS types_added,
    [x FOR x IN coalesce(old_types, []) IF NOT list_contains(type_ids, x)] AS types_removed,
    old_rating, new_rating
FROM staged LEFT JOIN loaded USING (creature_id)
