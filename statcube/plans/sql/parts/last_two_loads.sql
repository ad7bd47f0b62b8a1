(
    SELECT * FROM (
        SELECT *, dense_rank() OVER (PARTITION BY source_dataset_id ORDER BY loaded_at DESC) AS age
        FROM raw_observations
    )
    WHERE age <= 2
    QUALIFY max(age) OVER (PARTITION BY source_dataset_id) = 2
)
