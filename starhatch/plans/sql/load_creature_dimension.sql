SELECT creature_id, name AS creature_name, document_id, records FROM staged_creatures WHERE age = 1
