WITH paths AS (
    SELECT path, regexp_extract(path, '(?s)^(.*)/', 1) AS folder,
        last(coalesce(strlen(content), 0) ORDER BY modified_at, file_id) AS bytes,
        count(DISTINCT file_id) AS writes,
        max(modified_at) AS modified_at
    FROM landing_files
    GROUP BY path
)
SELECT folder, string_split(folder, '/')[3] AS bucket, string_split(folder, '/')[4] AS prefix,
    count(*) AS files,
    CAST(sum(bytes) AS BIGINT) AS bytes,
    CAST(sum(writes - 1) AS BIGINT) AS rewrites,
    max(modified_at) AS last_modified,
    min(path) FILTER (contains(path, 'fetch.log')) AS log_path
FROM paths
GROUP BY folder
