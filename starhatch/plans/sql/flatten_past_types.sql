WITH entries AS (
    SELECT document_id, creature_id, entry_no, entry
    FROM staged_creatures
    LEFT JOIN unnest(json_extract(record, '$.past_types[*]')) WITH ORDINALITY AS e (entry, entry_no) ON true
)
SELECT document_id, creature_id, CAST(entry_no - 1 AS INT) AS entry_pos, CAST(type_no - 1 AS INT) AS type_pos,
    TRY_CAST(regexp_extract(entry ->> '$.generation.id', '^[0-9]{1,18}$') AS BIGINT) AS generation_id,
    TRY_CAST(regexp_extract(past_type ->> '$.id', '^[0-9]{1,18}$') AS BIGINT) AS past_type_id
FROM entries
LEFT JOIN unnest(json_extract(entry, '$.types[*]')) WITH ORDINALITY AS t (past_type, type_no) ON true
