WITH names AS (
    SELECT group_name, min(line_no) AS first_line,
        regexp_replace(lower(group_name), '[^\pL\pN_]', '_', 'g') AS request
    FROM {{counting_lines}} GROUP BY group_name
), holders AS (
    SELECT request, arg_max(group_name, first_line) AS group_name
    FROM names SEMI JOIN {{topic_rows}} USING (group_name) GROUP BY request
), offered AS (
    SELECT request, 'mart' AS table_type, 'mart_' || request AS model,
        list(DISTINCT time_key) FILTER (value IS NOT NULL AND time_key IS NOT NULL) AS periods
    FROM holders JOIN {{topic_rows}} USING (group_name) GROUP BY request
    UNION ALL
    SELECT lower(source_dataset_id) AS request, 'fact', 'fct_' || request,
        list(DISTINCT time_key) FILTER (time_key IS NOT NULL)
    FROM raw_observations
    WHERE lower(source_dataset_id) NOT IN (SELECT request FROM holders) GROUP BY 1
), requests AS (
    SELECT request, NOT regexp_matches(request, '[^\pL\pN_]') AS is_valid
    FROM (SELECT request FROM names UNION SELECT lower(dataset_id) FROM dataset_details)
    WHERE request IS NOT NULL
), periods AS (
    SELECT r.request, is_valid, model, table_type, unnest(coalesce(periods, [NULL])) AS time_code
    FROM requests r LEFT JOIN offered o ON is_valid AND r.request = o.request
)
SELECT request,
    CASE WHEN NOT is_valid THEN 'invalid_name' WHEN model IS NULL THEN 'not_found'
         WHEN time_code IS NULL THEN 'no_periods' ELSE 'ok' END AS outcome,
    model, table_type, time_code,
    if(time_code IS NULL, NULL, row_number() OVER (PARTITION BY request ORDER BY time_code DESC))
        AS period_no
FROM periods
