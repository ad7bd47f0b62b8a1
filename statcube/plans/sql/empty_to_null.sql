SELECT write_id, nullif(dataset_id, '') AS dataset_id,
    nullif(source_data_updated_at, '') AS source_data_updated_at,
    nullif(dataset_title, '') AS dataset_title, nullif(run_id, '') AS run_id,
    nullif(remarks, '') AS remarks, written_at
FROM log_writes
