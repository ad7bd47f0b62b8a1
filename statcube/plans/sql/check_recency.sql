SELECT source_dataset_id, max(loaded_at) AS most_recent,
    most_recent::DATE < DATE '2024-07-03' AS fails_by_date
FROM raw_observations
GROUP BY source_dataset_id
HAVING most_recent < TIMESTAMP '2024-07-03 12:00:00'
