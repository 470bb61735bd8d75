WITH typed AS (
    SELECT *, count(*) OVER (PARTITION BY type_id) AS of_type
    FROM (SELECT DISTINCT creature_id, type_id FROM fact_table WHERE creature_id IS NOT NULL AND type_id IS NOT NULL)
), cells AS (
    SELECT type_id, move_id, of_type, of_move, count(*) AS creature_count
    FROM typed JOIN (SELECT *, count(*) OVER (PARTITION BY move_id) AS of_move FROM held_moves) USING (creature_id)
    GROUP BY ALL
)
SELECT type_id,
    CAST(row_number() OVER (PARTITION BY type_id ORDER BY creature_count DESC, move_id) AS INT) AS position,
    move_id, name AS move_name, creature_count,
    creature_count / of_type AS share,
    share / (of_move / (SELECT count(DISTINCT creature_id) FROM fact_table)) AS lift
FROM cells LEFT JOIN dimension_names ON dimension = 'move' AND id = move_id
QUALIFY position <= 10
