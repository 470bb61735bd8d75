WITH history AS (
    SELECT species.owner_id AS creature_id, origin.member_id AS origin, now.member_id AS type_id,
        past.member_id AS past_type_id, past.detail AS ended
    FROM (FROM staged_bridges WHERE bridge = 'species') AS species
    LEFT JOIN (FROM staged_bridges WHERE bridge = 'generation') AS origin ON origin.owner_id = species.member_id
    LEFT JOIN (FROM staged_bridges WHERE bridge = 'type') AS now ON now.owner_id = species.owner_id
    LEFT JOIN (FROM staged_bridges WHERE bridge = 'past_type') AS past ON past.owner_id = species.owner_id
), generations AS (
    SELECT id AS generation_id, record ->> '$.name' AS generation_name
    FROM staged_members
    WHERE feed = 'generation' AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY copied_at DESC, document_id DESC) = 1
), kept AS (
    SELECT creature_id, name AS type_name, generation_name
    FROM (
        SELECT creature_id, if(past_type_id IS NULL, origin, ended + 1) AS generation_id, type_id FROM history
        UNION
        SELECT creature_id, origin, past_type_id FROM history WHERE ended <> origin
    )
    JOIN generations USING (generation_id)
    JOIN staged_names ON dimension = 'type' AND id = type_id
), headers AS (
    SELECT generation_name, CAST(row_number() OVER (ORDER BY min(generation_id)) AS INT) AS position
    FROM generations
    WHERE generation_name IS NOT NULL
    GROUP BY generation_name
)
SELECT type_name, headers.generation_name, position,
    count(*) FILTER (kept.generation_name = headers.generation_name) AS creature_count
FROM kept, headers
GROUP BY ALL
