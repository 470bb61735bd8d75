SELECT file_id, feed, if(files.documents IS NULL, 'rejected', 'loaded') AS status,
    coalesce(len(files.documents), 0) AS documents,
    CAST(coalesce(list_sum([len(json_keys(doc)) FOR doc IN files.documents]), 0) AS BIGINT) AS members
FROM landed_feed_files AS files
