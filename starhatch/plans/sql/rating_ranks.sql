WITH rated AS (SELECT * FROM fact_ratings WHERE creature_id IS NOT NULL AND rating IS NOT NULL)
SELECT creature_id, rating,
    row_number() OVER by_row AS position,
    rank() OVER (ORDER BY rating DESC) AS rank,
    dense_rank() OVER (ORDER BY rating DESC) AS level,
    (SELECT min(rating) FROM rated WHERE rating > own.rating) - rating AS next_level_diff,
    rating - (SELECT max(rating) FROM rated WHERE rating < own.rating) AS prev_level_diff,
    lag(rating) OVER by_row - rating AS next_row_diff,
    rating - lead(rating) OVER by_row AS prev_row_diff
FROM rated AS own
WINDOW by_row AS (ORDER BY rating DESC, creature_id)
