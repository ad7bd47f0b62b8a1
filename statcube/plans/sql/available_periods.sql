SELECT DISTINCT source_dataset_id, time_key AS time_code,
    dense_rank() OVER (PARTITION BY source_dataset_id ORDER BY time_key DESC)::INT AS period_no
FROM raw_observations
WHERE time_key IS NOT NULL
