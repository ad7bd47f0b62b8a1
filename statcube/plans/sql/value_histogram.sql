SELECT source_dataset_id, unit_key,
    CASE WHEN value < 0 THEN 0 WHEN value >= 20 * width THEN 21
        ELSE floor(value / width) + 1 END::INT AS bucket,
    count(*) AS row_count
FROM (SELECT *, if(unit_key = 'PCT', 5, 500) AS width FROM raw_observations)
GROUP BY ALL
