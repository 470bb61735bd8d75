WITH standings AS (
    SELECT creature_id, stat_id, max(stat_value) AS value,
        (rank() OVER (PARTITION BY stat_id ORDER BY value) - 1) / count(*) OVER (PARTITION BY stat_id) AS standing
    FROM fact_table
    WHERE creature_id IS NOT NULL AND stat_id IS NOT NULL AND stat_value IS NOT NULL
    GROUP BY creature_id, stat_id
)
SELECT creature_id,
    max(value) FILTER (name = 'vigor') AS vigor,
    max(value) FILTER (name = 'might') AS might,
    max(value) FILTER (name = 'guard') AS guard,
    max(value) FILTER (name = 'focus') AS focus,
    max(value) FILTER (name = 'ward') AS ward,
    max(value) FILTER (name = 'haste') AS haste,
    first(stat_id ORDER BY standing DESC, stat_id) AS best_stat_id,
    max(standing) AS best_standing
FROM (SELECT DISTINCT creature_id FROM fact_table WHERE creature_id IS NOT NULL)
LEFT JOIN standings USING (creature_id)
LEFT JOIN dimension_names ON dimension = 'stat' AND id = stat_id
GROUP BY creature_id
