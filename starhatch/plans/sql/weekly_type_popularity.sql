WITH weeks AS (
    SELECT week_start, row_number() OVER (ORDER BY week_start) AS week_no
    FROM (
        SELECT DISTINCT CAST(date_trunc('week', copied_at) AS DATE) AS week_start
        FROM staged_documents
        WHERE feed = 'creature'
    )
), states AS (
    SELECT week_start, week_no, type_ids
    FROM weeks JOIN staged_creatures ON copied_at < week_start + 7
    QUALIFY row_number() OVER (PARTITION BY week_no, creature_id ORDER BY age) = 1
), counts AS (
    SELECT week_start, week_no, type_id, count(*) AS creature_count
    FROM (SELECT *, unnest(type_ids) AS type_id FROM states)
    GROUP BY ALL
)
SELECT own.week_start, own.type_id, own.creature_count,
    CASE WHEN own.week_no > 1 THEN own.creature_count - coalesce(earlier.creature_count, 0) END AS change
FROM counts AS own LEFT JOIN counts AS earlier ON earlier.type_id = own.type_id AND earlier.week_no = own.week_no - 1
