WITH RECURSIVE covers AS (
    SELECT geo_code AS geo_key, geo_code, parent_code FROM geo_areas
    UNION
    SELECT geo_key, above.geo_code, above.parent_code
    FROM covers JOIN geo_areas above ON above.geo_code = covers.parent_code
)
SELECT source_dataset_id, unit_key, time_key, geo_code, count(*) AS value_count,
    avg(value) AS mean_value, count(DISTINCT geo_key) AS areas_reporting
FROM raw_observations JOIN covers USING (geo_key)
WHERE isfinite(value)
GROUP BY ALL
