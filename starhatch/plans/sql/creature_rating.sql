SELECT creature_id, name AS creature_name, rating
FROM fact_ratings LEFT JOIN dimension_names ON dimension = 'creature' AND id = creature_id
