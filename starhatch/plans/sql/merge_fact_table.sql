WITH links AS (
    SELECT owner_id AS species_id, member_id AS generation_id FROM staged_bridges WHERE bridge = 'generation'
    UNION
    SELECT species_id, generation_id FROM fact_table WHERE generation_id IS NOT NULL
), rebuilt AS (
    SELECT owner_id AS creature_id,
        max(member_id) FILTER (bridge = 'species') AS species_id,
        greatest(count(*) FILTER (bridge = 'move'), 1) * greatest(count(*) FILTER (bridge = 'type'), 1)
            * greatest(count(*) FILTER (bridge = 'past_type'), 1) * greatest(count(*) FILTER (bridge = 'stat'), 1)
            AS rows_per_generation,
        CAST(sum(detail) FILTER (bridge = 'stat') AS BIGINT) AS rating
    FROM staged_bridges
    WHERE bridge <> 'generation'
    GROUP BY owner_id
), existing AS (
    SELECT sizes.creature_id, old_rows, rating
    FROM (SELECT creature_id, count(*) AS old_rows FROM fact_table GROUP BY ALL) AS sizes
    JOIN fact_ratings AS rated ON sizes.creature_id IS NOT DISTINCT FROM rated.creature_id
)
SELECT creature_id, if(old_rows IS NULL, 'inserted', 'replaced') AS action, coalesce(old_rows, 0) AS old_rows,
    rows_per_generation * greatest((SELECT count(*) FROM links WHERE links.species_id = rebuilt.species_id), 1)
        AS new_rows,
    rebuilt.rating
FROM rebuilt LEFT JOIN existing USING (creature_id)
UNION ALL
SELECT creature_id, 'kept', old_rows, old_rows, rating FROM existing ANTI JOIN rebuilt USING (creature_id)
