SELECT source_dataset_id, loaded_at, linear_index, unit_key, value
FROM raw_observations
WHERE unit_key = 'PCT' AND (value < 0 OR value > 100) OR unit_key = 'CNT' AND value <= 0
