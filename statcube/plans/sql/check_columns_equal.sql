SELECT source_dataset_id, loaded_at, linear_index, time_key, time_label
FROM raw_observations
WHERE time_key IS DISTINCT FROM time_label
