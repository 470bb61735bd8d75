SELECT creature_id, count(*) AS fact_rows, count(DISTINCT fact_table) AS distinct_rows,
    count(DISTINCT [species_id, generation_id]) * count(DISTINCT [move_id]) * count(DISTINCT [type_id])
        * count(DISTINCT [past_type_id, past_types_generation_id]) * count(DISTINCT [stat_id, stat_value])
        AS expected_rows,
    CASE
        WHEN distinct_rows < expected_rows THEN 'incomplete'
        WHEN fact_rows > distinct_rows THEN 'repeated'
        ELSE 'ok'
    END AS verdict
FROM fact_table
WHERE creature_id IS NOT NULL
GROUP BY creature_id
