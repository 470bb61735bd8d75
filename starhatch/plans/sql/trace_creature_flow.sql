WITH listed AS (
    SELECT id AS creature_id, max(fetched_at) AS listed_at FROM listed_entries WHERE feed = 'creature' GROUP BY ALL
), fetched AS (
    SELECT creature_id, fetched_at FROM fetched_creatures
), landed AS (
    SELECT creature_id, modified_at AS landed_at FROM landed_creatures
), staged AS (
    SELECT creature_id, copied_at AS staged_at FROM staged_creatures WHERE age = 1
), loaded AS (
    SELECT creature_id, count(*) AS row_count FROM fact_table GROUP BY ALL
)
SELECT creature_id, listed_at, fetched_at, landed_at, staged_at, coalesce(row_count, 0) AS fact_rows,
    CASE
        WHEN row_count IS NOT NULL THEN 'warehouse'
        WHEN staged_at IS NOT NULL THEN 'staged'
        WHEN landed_at IS NOT NULL THEN 'landed'
        WHEN fetched_at IS NOT NULL THEN 'fetched'
        ELSE 'listed'
    END AS reached
FROM listed
FULL JOIN fetched USING (creature_id)
FULL JOIN landed USING (creature_id)
FULL JOIN staged USING (creature_id)
FULL JOIN loaded USING (creature_id)
WHERE creature_id IS NOT NULL
