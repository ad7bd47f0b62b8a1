WITH fields AS (
    UNPIVOT (SELECT {{keys}}, status_code, status_label FROM raw_observations)
    ON COLUMNS(*) INTO NAME column_name VALUE bad_value
)
SELECT 'accepted_values' AS test_name, column_name, bad_value, count(*) AS row_count
FROM fields
WHERE column_name = 'status_code' AND bad_value NOT IN ('p', 'e', 'b', 'u', 'c', 'ep')
    OR column_name = 'sex_key' AND bad_value NOT IN ('F', 'M', 'T')
    OR column_name = 'freq_key' AND bad_value NOT IN ('A', 'Q', 'M')
GROUP BY column_name, bad_value
UNION ALL
SELECT 'not_accepted_values', column_name, bad_value, count(*)
FROM fields
WHERE suffix(column_name, '_key') AND bad_value = 'Unknown Key'
    OR column_name = 'status_label' AND bad_value = 'Unknown status code'
GROUP BY column_name, bad_value
