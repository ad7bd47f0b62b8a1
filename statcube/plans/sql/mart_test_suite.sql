WITH results AS (
    SELECT DISTINCT group_name AS model, 'value' AS column_name, 'not_null' AS test_name,
        0::BIGINT AS failures
    FROM {{topic_rows}} WHERE value IS NOT NULL
    UNION ALL
    SELECT group_name, stem || '_code', 'relationships', count(*) - count(known.code)
    FROM {{listings}} JOIN {{codes}} ON lower(source_dataset_id) = lower(id)
        LEFT JOIN (SELECT DISTINCT stem, code FROM stored_dimensions) known USING (stem, code)
    WHERE value IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, if(failures = 0, 'pass', 'fail') AS status FROM results
