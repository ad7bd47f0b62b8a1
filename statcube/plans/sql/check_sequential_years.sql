SELECT source_dataset_id, loaded_at, {{series_keys}},
    lag(time_key::INT) OVER (
        PARTITION BY source_dataset_id, loaded_at, {{series_keys}} ORDER BY time_key
    ) AS previous_year,
    time_key::INT AS this_year
FROM raw_observations
WHERE regexp_full_match(time_key, '\d{4}')
QUALIFY this_year <> previous_year + 1
