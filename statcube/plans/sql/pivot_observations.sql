SELECT source_dataset_id, unit_key, geo_key, time_key,
    coalesce(sum(value) FILTER (sex_key = 'F' AND isfinite(value)), 0) AS f_total,
    coalesce(sum(value) FILTER (sex_key = 'M' AND isfinite(value)), 0) AS m_total,
    coalesce(sum(value) FILTER (sex_key = 'T' AND isfinite(value)), 0) AS t_total,
    count(*) FILTER (status_code = 'p') AS status_p,
    count(*) FILTER (status_code = 'e') AS status_e,
    count(*) FILTER (status_code = 'c') AS status_c
FROM raw_observations
GROUP BY ALL
