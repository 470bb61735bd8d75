-- Each non-null id of each dimension once, under its smallest non-null name.
SELECT dimension, id, min(name) AS name FROM dimension_rows WHERE id IS NOT NULL GROUP BY ALL
