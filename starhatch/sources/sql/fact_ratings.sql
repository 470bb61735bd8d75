-- Each creature's sum over its distinct (stat, value) pairs.
SELECT creature_id, CAST(sum(stat_value) AS BIGINT) AS rating
FROM (SELECT DISTINCT creature_id, stat_id, stat_value FROM fact_table)
GROUP BY creature_id
