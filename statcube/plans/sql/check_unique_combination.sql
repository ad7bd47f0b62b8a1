SELECT source_dataset_id, {{keys}}, count(*) AS row_count
FROM raw_observations
GROUP BY ALL
HAVING count(*) > 1
