-- Each creature's latest good answer.
SELECT *
FROM creature_answers
QUALIFY row_number() OVER (PARTITION BY creature_id ORDER BY fetched_at DESC, response_id DESC) = 1
