(
    SELECT * FROM raw_observations
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY source_dataset_id)
)
