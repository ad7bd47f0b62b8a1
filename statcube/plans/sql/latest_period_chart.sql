SELECT source_dataset_id, geo_key AS geo_code, time_key AS time_code,
    avg(value) AS mean_value, count(*) AS value_count,
    row_number() OVER (PARTITION BY source_dataset_id ORDER BY round(avg(value), 6), geo_key)::INT
        AS bar_no
FROM (
    SELECT * FROM raw_observations
    QUALIFY time_key = max(time_key) OVER (PARTITION BY source_dataset_id)
)
WHERE geo_key IS NOT NULL AND isfinite(value)
GROUP BY source_dataset_id, geo_key, time_key
