SELECT CAST(copied_at AS DATE) AS day, feed, copied_by, count(*) AS documents,
    count(*) FILTER (doc IS NULL) AS unreadable,
    CAST(coalesce(sum(len(json_keys(doc))), 0) AS BIGINT) AS members,
    CAST(coalesce(sum(strlen(json_data)), 0) AS BIGINT) AS bytes
FROM (
    SELECT *, CASE WHEN json_type(TRY_CAST(json_data AS JSON)) = 'OBJECT' THEN json_data END AS doc
    FROM staged_documents
)
GROUP BY ALL
