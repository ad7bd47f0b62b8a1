SELECT source_dataset_id, geo_key AS geo_code, loaded_at, time_key AS time_code,
    avg(value) AS mean_value, count(*) AS value_count
FROM (
    SELECT * FROM {{newest_loads}}
    QUALIFY time_key = max(time_key) OVER (PARTITION BY source_dataset_id)
)
WHERE geo_key IS NOT NULL AND isfinite(value)
GROUP BY ALL
