SELECT creature_id, name AS creature_name, rating FROM fetched_creatures
