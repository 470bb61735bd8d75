WITH members AS (
    SELECT creature_id, min(creature_id) OVER alike AS group_id, count(*) OVER alike AS group_size,
        len(moves) AS move_count
    FROM (SELECT creature_id, list(move_id ORDER BY move_id) AS moves FROM held_moves GROUP BY creature_id)
    WINDOW alike AS (PARTITION BY moves)
), species AS (
    SELECT group_id, count(DISTINCT species_id) AS species_count
    FROM members JOIN fact_table USING (creature_id)
    GROUP BY group_id
)
SELECT creature_id, group_id, group_size, move_count, species_count
FROM members JOIN species USING (group_id)
WHERE group_size > 1
