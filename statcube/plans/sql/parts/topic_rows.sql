(
    SELECT group_name, lower(id) AS source_dataset_code, raw_observations.*
    FROM {{listings}} JOIN raw_observations ON lower(source_dataset_id) = lower(id)
)
