SELECT TRY_CAST(entry ->> '$.id' AS BIGINT) AS stat_id, entry ->> '$.name' AS stat_name,
    count(DISTINCT creature_id) AS creatures
FROM (SELECT creature_id, unnest(json_extract(record, '$.stats[*]')) AS entry FROM staged_creatures)
WHERE regexp_full_match(entry ->> '$.id', '[0-9]{1,18}')
GROUP BY ALL
