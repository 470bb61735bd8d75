-- One row per member of a staged JSON object. id is null if the key is no whole number.
SELECT document_id, feed, copied_at,
    member.key AS record_key,
    TRY_CAST(regexp_extract(member.key, '^[0-9]{1,18}$') AS BIGINT) AS id,
    member.value AS record
FROM staged_documents,
    json_each(CASE WHEN json_type(TRY_CAST(json_data AS JSON)) = 'OBJECT' THEN json_data END) AS member
