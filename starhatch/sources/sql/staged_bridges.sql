-- The six relations of the star, from each creature's latest record and from all generation records.
WITH newest AS (
    SELECT * FROM staged_creatures WHERE age = 1
), past_entries AS (
    SELECT creature_id, unnest(json_extract(record, '$.past_types[*]')) AS entry FROM newest
), stat_entries AS (
    SELECT creature_id, unnest(json_extract(record, '$.stats[*]')) AS entry FROM newest
), texts AS (
    SELECT 'past_type' AS bridge, creature_id, unnest(json_extract_string(entry, '$.types[*].id')) AS member,
        entry ->> '$.generation.id' AS detail
    FROM past_entries
    UNION ALL
    SELECT 'stat', creature_id, entry ->> '$.id', entry ->> '$.base_stat' FROM stat_entries
), relations AS (
    SELECT bridge, creature_id AS owner_id,
        TRY_CAST(regexp_extract(member, '^[0-9]{1,18}$') AS BIGINT) AS member_id,
        TRY_CAST(regexp_extract(detail, '^[0-9]{1,18}$') AS BIGINT) AS detail
    FROM texts
    UNION SELECT 'species', creature_id, species_id, NULL FROM newest
    UNION SELECT 'move', creature_id, unnest(move_ids), NULL FROM newest
    UNION SELECT 'type', creature_id, unnest(type_ids), NULL FROM newest
    UNION SELECT 'generation', id, generation_id, NULL FROM staged_entries WHERE dimension = 'species'
)
SELECT * FROM relations WHERE member_id IS NOT NULL OR bridge = 'species'
