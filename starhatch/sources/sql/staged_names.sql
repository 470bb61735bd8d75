-- For each listed id, the latest document that lists it and its smallest name there.
SELECT dimension, id, name, document_id
FROM staged_entries
QUALIFY row_number() OVER (PARTITION BY dimension, id ORDER BY copied_at DESC, document_id DESC, name NULLS LAST) = 1
