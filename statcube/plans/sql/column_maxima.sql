SELECT source_dataset_id, freq_key, unit_key, max(sex_key) AS max_sex_key,
    max(age_key) AS max_age_key, max(cause_key) AS max_cause_key,
    max(care_type_key) AS max_care_type_key, max(geo_key) AS max_geo_key,
    max(time_key) AS max_time_key, max(value) AS max_value, max(status_code) AS max_status_code,
    max(loaded_at) AS max_loaded_at
FROM raw_observations
GROUP BY ALL
