WITH years AS (
    SELECT source_dataset_id, {{series_keys}}, time_key::INT AS x, avg(value) AS y
    FROM {{newest_loads}} WHERE isfinite(value) AND regexp_full_match(time_key, '\d{4}')
    GROUP BY ALL
), fits AS (
    SELECT source_dataset_id, {{series_keys}}, count(*) AS points, max(x) + 1 AS forecast_year,
        regr_slope(y, x) AS b, avg(y) + regr_slope(y, x) * (max(x) + 1 - avg(x)) AS next_y,
        1e-9 * max(abs(y)) AS noise
    FROM years GROUP BY ALL HAVING points >= 5
)
SELECT * EXCLUDE (b, next_y, noise), if(abs(b) < noise, 0, b) AS slope,
    if(abs(next_y) < noise, 0, next_y) AS forecast
FROM fits
