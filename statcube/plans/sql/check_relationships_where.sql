SELECT source_dataset_id, loaded_at, linear_index
FROM raw_observations
WHERE loaded_at < TIMESTAMP '2024-09-01' AND source_dataset_id NOT IN (
    SELECT dataset_id FROM processed_log WHERE source_data_updated_at IS NOT NULL
)
