SELECT creature_id, name AS creature_name, CAST(sum(detail) AS BIGINT) AS rating
FROM staged_creatures LEFT JOIN staged_bridges ON bridge = 'stat' AND owner_id = creature_id
WHERE age = 1
GROUP BY ALL
