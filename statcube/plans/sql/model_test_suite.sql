WITH results AS (
    SELECT 'dim_' || stem AS model, stem || '_code' AS column_name, 'not_null' AS test_name,
        count(*) - count(code) AS failures
    FROM stored_dimensions GROUP BY stem
    UNION ALL
    SELECT 'dim_' || stem, stem || '_code', 'unique', count(*) FILTER (copies > 1)
    FROM (SELECT stem, count(code) AS copies FROM stored_dimensions GROUP BY stem, code)
    GROUP BY stem
    UNION ALL
    SELECT 'fct_' || lower(source_dataset_id), 'value', 'not_null', count(*) - count(value)
    FROM raw_observations GROUP BY 1
    UNION ALL
    SELECT 'fct_' || lower(source_dataset_id), stem || '_code', 'relationships',
        count(*) - count(known.code)
    FROM {{codes}} LEFT JOIN (SELECT DISTINCT stem, code FROM stored_dimensions) known
        USING (stem, code)
    GROUP BY 1, 2
)
SELECT *, if(failures = 0, 'pass', 'fail') AS status FROM results
