WITH listed AS (
    SELECT DISTINCT feed AS mart, TRY_CAST(raw_id AS BIGINT) AS id
    FROM (
        SELECT feed, unnest(if(feed = 'type', doc ->> '$.type[*].id', doc ->> '$.move[*].id')) AS raw_id
        FROM (SELECT feed, unnest(documents) AS doc FROM landed_feed_files WHERE feed IN ('type', 'move'))
    )
    WHERE regexp_full_match(raw_id, '[0-9]{1,18}')
), id_lists AS (
    SELECT mart, creature_id,
        list_distinct([TRY_CAST(regexp_extract(x, '^[0-9]{1,18}$') AS BIGINT) FOR x IN raw_ids]) AS ids
    FROM (
        SELECT 'type' AS mart, creature_id, json_extract_string(record, '$.types[*].id') AS raw_ids
        FROM landed_creatures
        UNION ALL
        SELECT 'move', creature_id, json_extract_string(record, '$.moves[*].id') FROM landed_creatures
    )
), stats AS (
    SELECT DISTINCT creature_id, entry ->> '$.id' AS stat_id,
        TRY_CAST(regexp_extract(entry ->> '$.base_stat', '^[0-9]{1,18}$') AS BIGINT) AS stat_value
    FROM (SELECT creature_id, unnest(json_extract(record, '$.stats[*]')) AS entry FROM landed_creatures)
    WHERE regexp_full_match(entry ->> '$.id', '[0-9]{1,18}')
)
SELECT mart, listed.id, count(creature_id) AS value
FROM (SELECT mart, creature_id, unnest(if(len(ids) > 0, ids, [NULL])) AS id FROM id_lists)
FULL JOIN listed USING (mart, id)
GROUP BY ALL
HAVING mart = 'type' OR value > 0
UNION ALL
SELECT 'rating', creature_id, CAST(sum(stat_value) AS BIGINT)
FROM landed_creatures LEFT JOIN stats USING (creature_id)
GROUP BY creature_id
