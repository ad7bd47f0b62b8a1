SELECT source_dataset_id, freq_key AS freq_code, unit_key AS unit_code, sex_key AS sex_code,
    age_key AS age_code, cause_key AS cause_code, care_type_key AS care_type_code,
    geo_key AS geo_code, time_key AS time_code,
    if(geo_key IS NULL, NULL, max(geo_label) OVER (PARTITION BY geo_key)) AS geo_name,
    if(unit_key IS NULL, NULL, max(unit_label) OVER (PARTITION BY unit_key)) AS unit_name,
    if(cause_key IS NULL, NULL, max(cause_label) OVER (PARTITION BY cause_key)) AS cause_name,
    value
FROM raw_observations
