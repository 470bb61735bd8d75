SELECT dimension, id, count(*) AS row_count, count(DISTINCT name) AS name_count,
    CASE WHEN id IS NULL THEN 'null_key' WHEN name_count > 1 THEN 'conflict' ELSE 'repeat' END AS problem
FROM dimension_rows
GROUP BY dimension, id
HAVING id IS NULL OR row_count > 1
