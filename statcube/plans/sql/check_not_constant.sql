SELECT source_dataset_id, geo_key, min(value) AS constant_value, count(value) AS value_count
FROM raw_observations
GROUP BY ALL
HAVING count(DISTINCT value) = 1
