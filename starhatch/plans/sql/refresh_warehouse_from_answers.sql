WITH per_url AS (
    SELECT *
    FROM creature_answers
    WHERE url IN (SELECT url FROM listed_entries WHERE feed IN ('creature', 'generation'))
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, response_id DESC) = 1
), creatures AS (
    FROM per_url QUALIFY row_number() OVER (PARTITION BY creature_id ORDER BY fetched_at DESC, response_id DESC) = 1
), id_lists AS (
    SELECT 'type' AS mart, creature_id, list_distinct(type_ids) AS ids FROM creatures
    UNION ALL
    SELECT 'move', creature_id, list_distinct(move_ids) FROM creatures
), listed AS (
    SELECT DISTINCT feed AS mart, id FROM listed_entries WHERE feed IN ('type', 'move') AND id IS NOT NULL
)
SELECT mart, listed.id, count(creature_id) AS value
FROM (SELECT mart, creature_id, unnest(if(len(ids) > 0, ids, [NULL])) AS id FROM id_lists)
FULL JOIN listed USING (mart, id)
GROUP BY ALL
HAVING mart = 'type' OR value > 0
UNION ALL
SELECT 'rating', creature_id, rating FROM creatures
