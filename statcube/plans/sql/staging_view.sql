SELECT linear_index, freq_key AS freq_code, freq_label AS freq_name,
    unit_key AS unit_code, unit_label AS unit_name, sex_key AS sex_code, sex_label AS sex_name,
    age_key AS age_code, age_label AS age_name, cause_key AS cause_code, cause_label AS cause_name,
    care_type_key AS care_type_code, care_type_label AS care_type_name,
    geo_key AS geo_code, geo_label AS geo_name, time_key AS time_code, time_label AS time_name,
    value, status_code, status_label AS status_description, source_dataset_id,
    TIMESTAMP '2025-01-01' AS staged_at, source_dataset_id AS dataset_id
FROM raw_observations
WHERE value IS NOT NULL OR status_code IS NOT NULL
