SELECT creature_id, name, species_id, move_ids, type_ids, document_id, records FROM staged_creatures WHERE age = 1
