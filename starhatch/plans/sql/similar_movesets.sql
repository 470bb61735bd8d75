WITH sized AS (SELECT *, count(*) OVER (PARTITION BY creature_id) AS moves FROM held_moves)
SELECT a.creature_id AS creature_a, b.creature_id AS creature_b, count(*) AS shared_moves,
    shared_moves / (a.moves + b.moves - shared_moves) AS similarity
FROM sized AS a JOIN sized AS b ON a.move_id = b.move_id AND a.creature_id < b.creature_id
GROUP BY a.creature_id, b.creature_id, a.moves, b.moves
HAVING 5 * shared_moves >= 4 * (a.moves + b.moves - shared_moves)
