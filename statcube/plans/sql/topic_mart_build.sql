SELECT group_name, age_key AS age_code, care_type_key AS care_type_code, cause_key AS cause_code,
    freq_key AS freq_code, geo_key AS geo_code, sex_key AS sex_code, time_key AS time_code,
    unit_key AS unit_code, value, source_dataset_code
FROM {{topic_rows}}
WHERE value IS NOT NULL
