-- Every staged version of every creature; age 1 is the latest.
SELECT id AS creature_id, document_id, copied_at, record,
    row_number() OVER (PARTITION BY id ORDER BY copied_at DESC, document_id DESC) AS age,
    count(*) OVER (PARTITION BY id) AS records,
    record ->> '$.name' AS name,
    TRY_CAST(regexp_extract(record ->> '$.species.id', '^[0-9]{1,18}$') AS BIGINT) AS species_id,
    list_sort(list_distinct([
        TRY_CAST(regexp_extract(x, '^[0-9]{1,18}$') AS BIGINT) FOR x IN json_extract_string(record, '$.moves[*].id')
    ])) AS move_ids,
    list_sort(list_distinct([
        TRY_CAST(regexp_extract(x, '^[0-9]{1,18}$') AS BIGINT) FOR x IN json_extract_string(record, '$.types[*].id')
    ])) AS type_ids
FROM staged_members
WHERE feed = 'creature' AND id IS NOT NULL
