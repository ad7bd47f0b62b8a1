SELECT * EXCLUDE (f, m, t), coalesce(f, 0) + coalesce(m, 0) AS both_sexes,
    coalesce(t, 0) - coalesce(f, 0) - coalesce(m, 0) AS remainder, f / nullif(m, 0) AS ratio
FROM (
    SELECT source_dataset_id, loaded_at, freq_key, unit_key, age_key, cause_key, care_type_key,
        geo_key, time_key,
        max(value) FILTER (sex_key = 'F' AND isfinite(value)) AS f,
        max(value) FILTER (sex_key = 'M' AND isfinite(value)) AS m,
        max(value) FILTER (sex_key = 'T' AND isfinite(value)) AS t
    FROM raw_observations WHERE sex_key IN ('F', 'M', 'T') GROUP BY ALL
)
