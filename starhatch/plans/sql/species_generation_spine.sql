SELECT creature_id, species_id, generation_id,
    CASE
        WHEN creature_id IS NULL THEN 'no_creature'
        WHEN species_id IS NULL THEN 'no_species'
        WHEN generation_id IS NULL THEN 'no_generation'
        ELSE 'matched'
    END AS status
FROM (SELECT creature_id, species_id FROM staged_creatures WHERE age = 1)
FULL JOIN (SELECT DISTINCT id AS species_id, generation_id FROM staged_entries WHERE dimension = 'species')
    USING (species_id)
