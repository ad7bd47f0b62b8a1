(
    WITH last_writes AS (
        SELECT * FROM log_writes
        QUALIFY row_number() OVER (
            PARTITION BY dataset_id ORDER BY written_at DESC, write_id DESC
        ) = 1
    ), applied AS (
        SELECT dataset_id,
            CASE WHEN {{trimmed w.source_data_updated_at}} <> '' THEN w.source_data_updated_at END
                AS source_data_updated_at,
            w.dataset_title, written_at AS last_processed_at_utc, run_id AS last_processed_run_id,
            remarks AS processing_remarks,
            if(stored.dataset_id IS NULL, 'inserted', 'updated') AS action
        FROM last_writes w LEFT JOIN processed_log stored USING (dataset_id)
        WHERE (stored.last_processed_at_utc > written_at) IS NOT TRUE
    )
    SELECT * FROM applied
    UNION ALL
    SELECT *, 'kept' FROM processed_log ANTI JOIN applied USING (dataset_id)
)
