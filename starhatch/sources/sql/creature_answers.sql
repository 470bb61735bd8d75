-- Each good answer about a creature, with ids in place of urls.
SELECT body_id AS creature_id,
    doc ->> '$.name' AS name,
    TRY_CAST(regexp_extract(doc ->> '$.species.url', url_id, 1) AS BIGINT) AS species_id,
    [TRY_CAST(regexp_extract(e ->> '$.move.url', url_id, 1) AS BIGINT) FOR e IN json_extract(doc, '$.moves[*]')]
        AS move_ids,
    [TRY_CAST(regexp_extract(e ->> '$.type.url', url_id, 1) AS BIGINT) FOR e IN json_extract(doc, '$.types[*]')]
        AS type_ids,
    [{
        id: TRY_CAST(regexp_extract(e ->> '$.stat.url', url_id, 1) AS BIGINT),
        name: e ->> '$.stat.name',
        base_stat: TRY_CAST(regexp_extract(e ->> '$.base_stat', '^[0-9]{1,18}$') AS BIGINT)
    } FOR e IN json_extract(doc, '$.stats[*]')] AS stats,
    [{
        generation_id: TRY_CAST(regexp_extract(e ->> '$.generation.url', url_id, 1) AS BIGINT),
        type_ids: [
            TRY_CAST(regexp_extract(t ->> '$.type.url', url_id, 1) AS BIGINT) FOR t IN json_extract(e, '$.types[*]')
        ]
    } FOR e IN json_extract(doc, '$.past_types[*]')] AS past_types,
    list_distinct([[s.id, s.base_stat] FOR s IN stats IF s.id IS NOT NULL]) AS stat_pairs,
    CAST(list_sum([pair[2] FOR pair IN stat_pairs]) AS BIGINT) AS rating,
    response_id, url, fetched_at
FROM (
    SELECT *, '(?:^|/)([0-9]{1,18})/[^/]*$' AS url_id
    FROM parsed_responses
    WHERE outcome = 'ok' AND route = 'creature'
)
