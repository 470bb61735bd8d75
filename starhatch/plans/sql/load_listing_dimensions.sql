SELECT dimension AS feed, id, name, document_id FROM staged_names WHERE dimension IN ('type', 'move')
