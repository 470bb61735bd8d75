WITH population AS (
    SELECT count(DISTINCT creature_id) AS everyone FROM held_moves
), common AS (
    SELECT * FROM held_moves QUALIFY count(*) OVER (PARTITION BY move_id) >= greatest(10, (FROM population) / 50)
), twos AS (
    SELECT a.creature_id, [a.move_id, b.move_id] AS ids
    FROM common AS a JOIN common AS b ON a.creature_id = b.creature_id AND a.move_id < b.move_id
    QUALIFY count(*) OVER (PARTITION BY a.move_id, b.move_id) >= greatest(10, (FROM population) / 50)
), threes AS (
    SELECT a.creature_id, list_append(a.ids, move_id) AS ids
    FROM twos AS a JOIN common AS b ON a.creature_id = b.creature_id AND a.ids[2] < move_id
    QUALIFY count(*) OVER (PARTITION BY a.ids, move_id) >= greatest(10, (FROM population) / 50)
), fours AS (
    SELECT a.creature_id, list_append(a.ids, move_id) AS ids
    FROM threes AS a JOIN common AS b ON a.creature_id = b.creature_id AND a.ids[3] < move_id
    QUALIFY count(*) OVER (PARTITION BY a.ids, move_id) >= greatest(10, (FROM population) / 50)
)
SELECT ids AS move_ids, CAST(len(ids) AS INT) AS size, count(*) AS creatures, count(*) / (FROM population) AS support
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY ids
