SELECT source_dataset_id, time_key, count(*) AS row_count
FROM raw_observations
GROUP BY ALL
HAVING count(value) = 0
