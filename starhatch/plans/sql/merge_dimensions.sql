WITH incoming AS (
    SELECT dimension, id, name FROM staged_names
    UNION ALL
    SELECT feed, id, record ->> '$.name'
    FROM staged_members
    WHERE feed IN ('creature', 'generation') AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed, id ORDER BY copied_at DESC, document_id DESC) = 1
)
SELECT dimension, id, coalesce(incoming.name, existing.name) AS name,
    CASE
        WHEN existing.id IS NULL THEN 'inserted'
        WHEN coalesce(incoming.name, existing.name) IS DISTINCT FROM existing.name THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM dimension_names AS existing FULL JOIN incoming USING (dimension, id)
WHERE dimension <> 'stat'
