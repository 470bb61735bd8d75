WITH RECURSIVE nodes AS (
    SELECT response_id, route, fetched_at, member.key AS path, member.value AS node
    FROM parsed_responses, json_each(doc) AS member
    WHERE outcome = 'ok'
    UNION ALL
    SELECT response_id, route, fetched_at, nodes.path || if(json_type(node) = 'ARRAY', '[]', '.' || child.key),
        child.value
    FROM nodes, json_each(node) AS child
    WHERE json_type(node) IN ('OBJECT', 'ARRAY')
)
SELECT route, path,
    CASE
        WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN json_type(node) = 'VARCHAR' THEN 'string'
        ELSE lower(json_type(node))
    END AS kind,
    count(DISTINCT response_id) AS responses,
    count(*) AS occurrences,
    min(fetched_at) AS first_seen,
    max(fetched_at) AS last_seen
FROM nodes
GROUP BY ALL
