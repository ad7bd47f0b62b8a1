SELECT 'withheld_is_empty' AS rule_name, source_dataset_id, loaded_at, linear_index, value
FROM raw_observations
WHERE status_code = 'c' AND value IS NOT NULL
UNION ALL
SELECT 'count_not_negative', source_dataset_id, loaded_at, linear_index, value
FROM raw_observations
WHERE unit_key = 'CNT' AND (value >= 0) IS NOT TRUE
