-- Each creature's latest landed record.
SELECT TRY_CAST(member.key AS BIGINT) AS creature_id, member.value AS record, modified_at
FROM (
    SELECT file_id, modified_at, unnest(documents) AS doc, generate_subscripts(documents, 1) AS doc_index
    FROM landed_feed_files
    WHERE feed = 'creature'
), json_each(doc) AS member
WHERE regexp_full_match(member.key, '[0-9]{1,18}')
QUALIFY row_number() OVER (PARTITION BY member.key ORDER BY modified_at DESC, file_id DESC, doc_index DESC) = 1
