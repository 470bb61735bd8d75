SELECT creature_id, generation_id, type_id, source FROM dated_types
