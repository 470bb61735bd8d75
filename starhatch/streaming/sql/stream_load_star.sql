WITH members AS (
    SELECT feed, (modified_at, file_id, doc_index) AS place, member.key, member.value AS record,
        TRY_CAST(regexp_extract(member.key, '^[0-9]{1,18}$') AS BIGINT) AS record_id
    FROM (
        SELECT *, unnest(documents) AS doc, generate_subscripts(documents, 1) AS doc_index FROM landed_feed_files
    ), json_each(doc) AS member
), entries AS (
    SELECT dimension, place, record_id, entry ->> '$.name' AS name,
        TRY_CAST(regexp_extract(entry ->> '$.id', '^[0-9]{1,18}$') AS BIGINT) AS id
    FROM (
        SELECT 'species' AS dimension, place, record_id, unnest(json_extract(record, '$.creature_species[*]')) AS entry
        FROM members WHERE feed = 'generation' AND record_id IS NOT NULL
        UNION ALL
        SELECT 'stat', place, record_id, unnest(json_extract(record, '$.stats[*]'))
        FROM members WHERE feed = 'creature' AND record_id IS NOT NULL
        UNION ALL
        SELECT feed, place, NULL, unnest(json_extract(record, '$[*]'))
        FROM members WHERE feed IN ('type', 'move') AND key = feed
    )
    UNION ALL
    SELECT feed, place, record_id, record ->> '$.name', record_id FROM members WHERE feed IN ('creature', 'generation')
), named AS (
    SELECT dimension, id, name FROM entries WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dimension, id ORDER BY place DESC, name NULLS LAST) = 1
), held AS (
    SELECT dimension, creature_id, TRY_CAST(regexp_extract(raw_id, '^[0-9]{1,18}$') AS BIGINT) AS id
    FROM (
        SELECT 'creature' AS dimension, creature_id, CAST(creature_id AS VARCHAR) AS raw_id FROM landed_creatures
        UNION ALL SELECT 'species', creature_id, record ->> '$.species.id' FROM landed_creatures
        UNION ALL SELECT 'stat', creature_id, unnest(json_extract_string(record, '$.stats[*].id')) FROM landed_creatures
        UNION ALL SELECT 'type', creature_id, unnest(json_extract_string(record, '$.types[*].id')) FROM landed_creatures
        UNION ALL SELECT 'move', creature_id, unnest(json_extract_string(record, '$.moves[*].id')) FROM landed_creatures
    )
)
SELECT dimension, id, name, count(DISTINCT creature_id) AS creatures
FROM named LEFT JOIN (
    SELECT * FROM held
    UNION ALL
    SELECT 'generation', creature_id, record_id FROM held JOIN entries USING (dimension, id) WHERE dimension = 'species'
) USING (dimension, id)
GROUP BY ALL
