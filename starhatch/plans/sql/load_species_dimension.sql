SELECT id AS species_id, name AS species_name, document_id FROM staged_names WHERE dimension = 'species'
