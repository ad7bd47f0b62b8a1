WITH bands AS (
    SELECT DISTINCT source_dataset_id, age_key,
        split_part(age_key[2:], '-', 1)::INT AS lower_bound,
        split_part(age_key, '-', 2)::INT + 1 AS upper_bound
    FROM raw_observations WHERE regexp_full_match(age_key, 'A\d{1,3}-\d{1,3}')
)
SELECT *,
    lead(lower_bound) OVER (
        PARTITION BY source_dataset_id ORDER BY lower_bound, upper_bound, age_key
    ) AS next_lower,
    CASE
        WHEN lower_bound >= upper_bound THEN 'empty_range'
        WHEN upper_bound > next_lower THEN 'overlap'
        WHEN upper_bound < next_lower THEN 'gap'
    END AS problem
FROM bands
QUALIFY problem IS NOT NULL
