WITH days AS (
    SELECT unnest(generate_series(min(loaded_at)::DATE, max(loaded_at)::DATE, INTERVAL 1 DAY))::DATE
        AS date_day
    FROM raw_observations
), loads AS (
    SELECT loaded_at::DATE AS date_day, count(*) AS n
    FROM raw_observations GROUP BY source_dataset_id, loaded_at
)
SELECT date_day, count(n) AS loads, coalesce(sum(n), 0)::BIGINT AS rows_loaded
FROM days LEFT JOIN loads USING (date_day)
GROUP BY date_day
