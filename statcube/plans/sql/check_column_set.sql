WITH present AS (SELECT table_name, column_name FROM source_columns WHERE table_schema = 'public'),
expected AS (
    SELECT table_name, unnest(['linear_index', 'value', 'status_code', 'status_label',
        'source_dataset_id', 'loaded_at']) AS column_name
    FROM present
    UNION
    SELECT table_name, unnest([column_name, column_name[:-5] || '_label'])
    FROM present
    WHERE regexp_full_match(column_name, '(freq|unit|sex|age|cause|care_type|geo|time)_key')
)
SELECT *, 'missing' AS problem FROM (FROM expected EXCEPT FROM present)
UNION ALL
SELECT *, 'unexpected' FROM (FROM present EXCEPT FROM expected)
