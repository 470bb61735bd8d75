WITH counted AS (SELECT *, count(*) OVER (PARTITION BY move_id) AS holders FROM held_moves)
SELECT a.move_id AS move_a, b.move_id AS move_b, count(*) AS together, a.holders AS count_a, b.holders AS count_b,
    together / (count_a + count_b - together) AS jaccard,
    together * (SELECT count(DISTINCT creature_id) FROM held_moves) / (count_a * count_b) AS lift
FROM counted AS a JOIN counted AS b ON a.creature_id = b.creature_id AND a.move_id < b.move_id
GROUP BY move_a, move_b, count_a, count_b
HAVING together >= 5
