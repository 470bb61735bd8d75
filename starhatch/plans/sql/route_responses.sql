SELECT response_id, route, string_split(url, '/')[-2] AS url_segment, outcome,
    CASE WHEN outcome = 'ok' THEN body_id END AS body_id
FROM parsed_responses
