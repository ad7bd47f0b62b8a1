WITH codes AS {{codes}}
SELECT 'dim_' || stem AS model, 'dimension' AS kind,
    stem || '_code,' || stem || '_name' AS column_names,
    count(*) AS row_count, count(*) - count(name) AS null_count,
    (SELECT count(DISTINCT lower(source_dataset_id)) FROM codes WHERE stem = d.stem) AS source_count
FROM {{dimensions}} d
GROUP BY stem
UNION ALL
SELECT 'fct_' || id, 'fact',
    concat_ws(',', (
        SELECT string_agg(DISTINCT stem || '_code', ',' ORDER BY stem || '_code')
        FROM codes WHERE lower(source_dataset_id) = id
    ), 'value', 'source_dataset_id'),
    count(*), count(*) - count(value), 1
FROM (SELECT lower(source_dataset_id) AS id, value FROM raw_observations)
GROUP BY id
