SELECT table_name, column_name, ordinal_position, data_type, is_nullable = 'YES' AS nullable,
    CASE
        WHEN suffix(column_name, '_key') AND replace(column_name, '_key', '') <> ''
            THEN 'Code for ' || replace(column_name, '_key', '') || ' dimension'
        WHEN suffix(column_name, '_label') AND replace(column_name, '_label', '') <> ''
            THEN 'Label for ' || replace(column_name, '_label', '') || ' dimension'
        WHEN column_name = 'value' THEN 'Numeric value for the indicator'
        WHEN column_name = 'source_dataset_id' THEN 'Source dataset identifier'
        WHEN column_name = 'dataset_id' THEN 'Dataset identifier'
        ELSE 'Column ' || column_name
    END AS description,
    (SELECT count(*) FROM raw_observations WHERE lower(source_dataset_id) = table_name) AS row_count
FROM source_columns
WHERE table_schema = 'public'
