WITH marked AS (
    SELECT *,
        (name, species_id, type_ids, move_ids) IS DISTINCT FROM lag((name, species_id, type_ids, move_ids))
            OVER (PARTITION BY creature_id ORDER BY age DESC) AS starts
    FROM staged_creatures
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY creature_id ORDER BY age DESC) AS version_no FROM marked
), versions AS (
    SELECT creature_id, version_no, name, species_id, type_ids, len(move_ids) AS move_count, count(*) AS records,
        min(copied_at) AS valid_from
    FROM numbered
    GROUP BY ALL
)
SELECT *, lead(valid_from) OVER (PARTITION BY creature_id ORDER BY version_no) AS valid_to FROM versions
