SELECT source_dataset_id, {{keys}}, linear_index, value, status_code, loaded_at
FROM raw_observations
QUALIFY row_number() OVER (
    PARTITION BY source_dataset_id, {{keys}}
    ORDER BY loaded_at DESC, linear_index DESC, value DESC NULLS LAST, status_code DESC NULLS LAST
) = 1
