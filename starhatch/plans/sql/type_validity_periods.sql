WITH held AS (
    SELECT creature_id, past_types_generation_id AS valid_to, past_type_id AS type_id
    FROM fact_table
    WHERE past_type_id IS NOT NULL AND past_types_generation_id IS NOT NULL
    UNION
    SELECT creature_id, NULL, type_id FROM fact_table WHERE type_id IS NOT NULL
), periods AS (
    SELECT creature_id, valid_to, list(type_id) AS type_ids, row_number() OVER in_time AS period_no,
        lag(valid_to) OVER in_time AS earlier_end
    FROM held
    GROUP BY creature_id, valid_to
    WINDOW in_time AS (PARTITION BY creature_id ORDER BY valid_to NULLS LAST)
)
SELECT creature_id, CAST(period_no AS INT) AS period_no, unnest(type_ids) AS type_id,
    coalesce(earlier_end + 1, origin) AS valid_from, valid_to
FROM periods JOIN (SELECT creature_id, min(generation_id) AS origin FROM fact_table GROUP BY ALL) USING (creature_id)
