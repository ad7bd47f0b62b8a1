WITH tables AS (
    SELECT table_name, list(column_name ORDER BY ordinal_position, column_name) AS names
    FROM source_columns WHERE table_schema = 'public' GROUP BY ALL
), models AS (
    SELECT table_name,
        [name FOR name IN names IF name = 'linear_index']
            || flatten([
                [name[:-5] || '_code', name[:-5] || '_name'] FOR name IN names
                IF suffix(name, '_key') AND list_contains(names, name[:-5] || '_label')
            ])
            || ['value']
            || [
                if(name = 'status_label', 'status_description', name) FOR name IN names
                IF contains(name, 'status')
            ]
            || [name FOR name IN names IF name = 'source_dataset_id']
            || ['staged_at', 'dataset_id'] AS staged,
        CASE WHEN NOT list_has_all(names, ['value', 'status_code']) THEN 'missing_column'
             WHEN list_unique(staged) < len(staged) THEN 'repeated_column'
             ELSE 'built' END AS outcome
    FROM tables
), counts AS (
    SELECT lower(source_dataset_id) AS table_name, count(*) AS n, count(*) - count(value) AS bare
    FROM raw_observations WHERE value IS NOT NULL OR status_code IS NOT NULL GROUP BY ALL
)
SELECT table_name, 'stg_' || table_name AS model, outcome,
    if(outcome = 'built', array_to_string(staged, ','), NULL) AS column_names,
    if(outcome = 'built', coalesce(n, 0), NULL) AS row_count,
    if(outcome = 'built', coalesce(bare, 0), NULL) AS status_only_rows
FROM models LEFT JOIN counts USING (table_name)
