WITH points AS (
    SELECT DISTINCT source_dataset_id, geo_code, radians(latitude) AS lat, radians(longitude) AS lon
    FROM raw_observations JOIN geo_areas ON geo_key = geo_code
    WHERE isfinite(latitude) AND isfinite(longitude)
), angles AS (
    SELECT source_dataset_id, a.geo_code, b.geo_code AS nearest_code,
        2 * asin(least(1, sqrt(
            sin((b.lat - a.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ^ 2
        ))) AS angle
    FROM points a JOIN points b USING (source_dataset_id) WHERE a.geo_code <> b.geo_code
)
SELECT * EXCLUDE (angle), 6371 * angle AS distance_km, 3961 * angle AS distance_mi
FROM angles
QUALIFY row_number() OVER (
    PARTITION BY source_dataset_id, geo_code ORDER BY round(distance_km, 6), nearest_code
) = 1
