(
    SELECT * FROM (
        SELECT source_dataset_id, value,
            unnest(['freq', 'unit', 'sex', 'age', 'cause', 'care_type', 'geo', 'time']) AS stem,
            unnest([{{keys}}]) AS code,
            unnest([freq_label, unit_label, sex_label, age_label, cause_label, care_type_label,
                geo_label, time_label]) AS label
        FROM raw_observations
    ) WHERE code IS NOT NULL
)
