WITH annual AS (
    SELECT source_dataset_id, geo_key, time_key::INT AS year_no, linear_index, value
    FROM raw_observations WHERE geo_key IS NOT NULL AND regexp_full_match(time_key, '\d{4}')
), years AS (
    SELECT source_dataset_id, geo_key, min(year_no) AS first_year,
        unnest(generate_series(min(year_no), max(year_no)))::INT AS year_no
    FROM annual GROUP BY source_dataset_id, geo_key
)
SELECT source_dataset_id, geo_key, year_no, year_no - first_year + 1 AS step_no,
    count(linear_index) AS row_count, count(value) AS value_count
FROM years LEFT JOIN annual USING (source_dataset_id, geo_key, year_no)
GROUP BY ALL
