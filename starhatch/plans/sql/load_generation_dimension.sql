SELECT id AS generation_id, record ->> '$.name' AS generation_name, document_id
FROM staged_members
WHERE feed = 'generation' AND id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY copied_at DESC, document_id DESC) = 1
