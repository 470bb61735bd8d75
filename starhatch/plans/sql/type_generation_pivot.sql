SELECT name AS type_name,
    count(creature_id) FILTER (generation_id = 1) AS gen_1,
    count(creature_id) FILTER (generation_id = 2) AS gen_2,
    count(creature_id) FILTER (generation_id = 3) AS gen_3,
    count(creature_id) FILTER (generation_id = 4) AS gen_4,
    count(creature_id) FILTER (generation_id = 5) AS gen_5,
    count(creature_id) FILTER (generation_id = 6) AS gen_6,
    count(creature_id) FILTER (generation_id = 7) AS gen_7,
    count(creature_id) FILTER (generation_id = 8) AS gen_8
FROM dated_types JOIN dimension_names ON dimension = 'type' AND id = type_id
WHERE generation_id IN (SELECT generation_id FROM dim_generation)
GROUP BY name
