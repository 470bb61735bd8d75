-- The species, types and moves that staged documents list under a whole-number id.
SELECT dimension, document_id, copied_at, generation_id, TRY_CAST(entry ->> '$.id' AS BIGINT) AS id,
    entry ->> '$.name' AS name
FROM (
    SELECT 'species' AS dimension, document_id, copied_at, id AS generation_id,
        unnest(json_extract(record, '$.creature_species[*]')) AS entry
    FROM staged_members
    WHERE feed = 'generation' AND id IS NOT NULL
    UNION ALL
    SELECT feed, document_id, copied_at, NULL, unnest(json_extract(record, '$[*]'))
    FROM staged_members
    WHERE feed IN ('type', 'move') AND record_key = feed
)
WHERE regexp_full_match(entry ->> '$.id', '[0-9]{1,18}')
