SELECT source_dataset_id, loaded_at, count(*) AS row_count, count(value) AS value_count,
    count(value) / count(*) AS proportion
FROM raw_observations
GROUP BY ALL
HAVING 20 * value_count < 19 * row_count
