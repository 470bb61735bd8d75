SELECT creature_id, name, species_id, move_ids, type_ids, stats, past_types, response_id FROM fetched_creatures
