SELECT *, fetched_at > cutoff AS is_unprocessed
FROM (
    SELECT download_id, dataset_id, fetched_at,
        (SELECT coalesce(max(last_processed_at_utc), TIMESTAMP '2020-01-01') FROM processed_log)
            AS cutoff
    FROM cube_files
)
