SELECT table_schema, table_name,
    coalesce(array_to_string([
        name[:-5] FOR name IN names
        IF suffix(name, '_key') AND list_contains(names, name[:-5] || '_label')
    ], ','), '') AS dimensions,
    coalesce(array_to_string([name FOR name IN names IF contains(name, 'status')], ','), '')
        AS status_columns,
    len([name FOR name IN names IF contains(name, 'status')]) > 0 AS has_status,
    list_contains(names, 'value') AS has_value,
    list_contains(names, 'linear_index') AS has_linear_index,
    list_contains(names, 'source_dataset_id') AS has_source_dataset,
    len(names) AS column_count
FROM (
    SELECT table_schema, table_name,
        list(column_name ORDER BY ordinal_position, column_name) AS names
    FROM source_columns GROUP BY ALL
)
