SELECT group_name, time_key AS time_code, geo_key AS geo_code, avg(value) AS mean_value,
    count(*) AS value_count, time_key = newest AS is_default
FROM (
    SELECT *, max(time_key) OVER (PARTITION BY group_name) AS newest
    FROM {{topic_rows}} WHERE value IS NOT NULL
)
WHERE time_key IS NOT NULL AND geo_key IS NOT NULL AND isfinite(value)
GROUP BY ALL
