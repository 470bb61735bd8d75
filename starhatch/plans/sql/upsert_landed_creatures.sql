SELECT creature_id,
    if(creature_id IN (SELECT creature_id FROM landed_creatures), 'replaced', 'inserted') AS action,
    name, species_id, len(move_ids) AS move_count
FROM fetched_creatures
UNION ALL
SELECT creature_id, 'kept', record ->> '$.name',
    TRY_CAST(regexp_extract(record ->> '$.species.id', '^[0-9]{1,18}$') AS BIGINT),
    len(json_extract(record, '$.moves[*]'))
FROM landed_creatures ANTI JOIN fetched_creatures USING (creature_id)
