WITH raw_columns AS (
    SELECT table_name, column_name FROM source_columns WHERE table_schema = 'public'
), keyed AS (
    SELECT table_name, column_name[:-5] AS stem FROM raw_columns WHERE suffix(column_name, '_key')
)
SELECT stem, stem || '_key' AS key_column,
    first(column_name ORDER BY table_name, column_name) AS label_column,
    count(DISTINCT table_name) AS tables_count
FROM keyed JOIN raw_columns USING (table_name)
WHERE column_name IN (stem || '_label', stem || '_name')
    AND stem NOT IN ('value', 'status', 'source_dataset', 'linear_index', 'time_format')
GROUP BY stem
