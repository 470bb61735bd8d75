WITH RECURSIVE edges AS (
    SELECT *, count(*) OVER (PARTITION BY side, node) AS degree
    FROM (
        SELECT 'creature' AS side, creature_id AS node, 'move' AS other_side, move_id AS other FROM held_moves
        UNION ALL
        SELECT 'move', move_id, 'creature', creature_id FROM held_moves
    )
), scores AS (
    SELECT DISTINCT 0 AS step, side, node, degree, CAST(1 AS DOUBLE) AS score FROM edges
    UNION ALL
    SELECT step + 1, other_side, other, count(*), 0.15 + 0.85 * sum(score / edges.degree)
    FROM scores JOIN edges USING (side, node)
    WHERE step < 20
    GROUP BY step, other_side, other
)
SELECT node AS move_id, degree AS creature_count, score FROM scores WHERE step = 20 AND side = 'move'
