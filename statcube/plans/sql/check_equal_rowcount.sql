SELECT source_dataset_id, time_key,
    count(*) FILTER (age = 2) AS previous_rows, count(*) FILTER (age = 1) AS newest_rows
FROM {{last_two_loads}}
GROUP BY ALL
HAVING previous_rows <> newest_rows
