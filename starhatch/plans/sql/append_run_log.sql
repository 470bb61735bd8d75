SELECT listing_id, if(announced IS NULL, 'ERROR', 'INFO') AS level,
    '[' || strftime(fetched_at, '%d-%m-%Y %H:%M:%S') || ': ' || level || '] '
        || CASE
            WHEN announced IS NULL THEN 'Failed to list '
            WHEN feed IN ('creature', 'generation') THEN 'Got ' || announced || ' urls from '
            ELSE 'Got ' || announced || ' names from '
        END || split_part(url, '?', 1) AS line
FROM parsed_listings
