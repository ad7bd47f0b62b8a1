SELECT source_relation, dataset_id, source_data_updated_at, dataset_title, last_processed_at_utc,
    last_processed_run_id, write_id::VARCHAR AS write_id, run_id, written_at
FROM (
    SELECT 'processed_log' AS source_relation, * FROM processed_log
    UNION ALL BY NAME
    SELECT 'log_writes' AS source_relation, * FROM log_writes
)
WHERE source_data_updated_at IS NOT NULL
