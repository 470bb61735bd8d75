WITH records AS (
    SELECT feed, copied_at, record, json_keys(record) AS present,
        if(feed = 'creature', ['id', 'name', 'moves', 'species', 'stats', 'types', 'past_types'],
            ['id', 'name', 'creature_species']) AS wanted
    FROM staged_members
    WHERE feed IN ('creature', 'generation') AND id IS NOT NULL
), findings AS (
    SELECT feed, field, copied_at,
        CASE
            WHEN NOT list_contains(wanted, field) THEN 'unknown'
            WHEN NOT list_contains(present, field) THEN 'absent'
            WHEN json_type(record, '/' || field) = 'NULL' THEN 'null'
            WHEN field IN ('id', 'name') THEN NULL
            WHEN json_type(record, '/' || field) <> if(field = 'species', 'OBJECT', 'ARRAY') THEN 'wrong_kind'
        END AS problem
    FROM (SELECT *, unnest(list_distinct(wanted || present)) AS field FROM records)
)
SELECT feed, field, problem, count(*) AS records, min(copied_at) AS first_seen, max(copied_at) AS last_seen
FROM findings
WHERE problem IS NOT NULL
GROUP BY ALL
