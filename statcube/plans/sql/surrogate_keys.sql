SELECT source_dataset_id, loaded_at, linear_index,
    md5(array_to_string([coalesce(part, '_dbt_utils_surrogate_key_null_') FOR part IN parts], '-'))
        AS cell_id,
    md5(array_to_string([coalesce(part, '') FOR part IN parts], '-')) AS legacy_cell_id
FROM (SELECT *, [source_dataset_id, {{keys}}] AS parts FROM raw_observations)
