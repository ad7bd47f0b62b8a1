SELECT source_dataset_id, time_key,
    count(status_code) AS flagged_rows, count(*) - count(status_code) AS plain_rows
FROM raw_observations
GROUP BY ALL
HAVING flagged_rows >= plain_rows
