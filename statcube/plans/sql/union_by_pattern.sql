SELECT 'public.' || table_name AS source_relation,
    if('geo_key' IN names, geo_key, NULL) AS geo_key,
    if('time_key' IN names, time_key, NULL) AS time_key,
    if('sex_key' IN names, sex_key, NULL) AS sex_key,
    if('value' IN names, value, NULL) AS value
FROM raw_observations JOIN (
    SELECT table_name, list(lower(column_name)) AS names
    FROM source_columns
    WHERE table_schema = 'public' AND prefix(upper(table_name), 'HLTH_')
        AND NOT contains(upper(table_name), '_CARE_')
    GROUP BY ALL
) ON table_name = lower(source_dataset_id)
