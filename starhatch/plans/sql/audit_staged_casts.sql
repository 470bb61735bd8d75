WITH fields AS (
    SELECT document_id, record_key, unnest([
        ('key', [record_key]),
        ('species.id', [record ->> '$.species.id']),
        ('moves.id', record ->> '$.moves[*].id'),
        ('types.id', record ->> '$.types[*].id'),
        ('stats.id', record ->> '$.stats[*].id'),
        ('stats.base_stat', record ->> '$.stats[*].base_stat'),
        ('past_types.generation.id', record ->> '$.past_types[*].generation.id'),
        ('past_types.types.id', record ->> '$.past_types[*].types[*].id')
    ]) AS found
    FROM staged_members
    WHERE feed = 'creature'
)
SELECT document_id, record_key, found[1] AS field,
    len([x FOR x IN found[2] IF NOT regexp_full_match(x, '[0-9]{1,18}')]) AS bad_values
FROM fields
WHERE bad_values > 0
UNION ALL
SELECT document_id, NULL, 'document', 1
FROM staged_documents
WHERE feed = 'creature' AND json_data IS NOT NULL AND json_type(TRY_CAST(json_data AS JSON)) IS DISTINCT FROM 'OBJECT'
