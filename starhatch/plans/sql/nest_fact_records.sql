SELECT creature_id,
    list_sort(list_distinct(list(species_id))) AS species_ids,
    list_sort(list_distinct(list(generation_id))) AS generation_ids,
    list_sort(list_distinct(list(move_id))) AS move_ids,
    list_sort(list_distinct(list(type_id))) AS type_ids,
    [{type_id: p[1], generation_id: p[3]} FOR p IN list_sort(list_distinct(list(past)))] AS past_types,
    [{stat_id: s[1], stat_value: s[3]} FOR s IN list_sort(list_distinct(list(stat)))] AS stats
FROM (
    -- The flag in the middle of a pair sorts a null second field first.
    SELECT *,
        if(past_type_id IS NULL, NULL, (past_type_id, past_types_generation_id IS NOT NULL, past_types_generation_id))
            AS past,
        if(stat_id IS NULL, NULL, (stat_id, stat_value IS NOT NULL, stat_value)) AS stat
    FROM fact_table
)
WHERE creature_id IS NOT NULL
GROUP BY creature_id
