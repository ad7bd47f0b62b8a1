WITH marts AS (
    SELECT group_name,
        'mart_' || regexp_replace(lower(group_name), '[^\pL\pN_]', '_', 'g') AS mart_name,
        concat_ws(',',
            if(count(age_key) > 0, 'age_code', NULL),
            if(count(care_type_key) > 0, 'care_type_code', NULL),
            if(count(cause_key) > 0, 'cause_code', NULL),
            if(count(freq_key) > 0, 'freq_code', NULL),
            if(count(geo_key) > 0, 'geo_code', NULL),
            if(count(sex_key) > 0, 'sex_code', NULL),
            if(count(time_key) > 0, 'time_code', NULL),
            if(count(unit_key) > 0, 'unit_code', NULL)
        ) AS code_columns,
        count(value) AS row_count
    FROM {{topic_rows}} GROUP BY group_name
)
SELECT group_name, mart_name,
    coalesce(array_to_string([
        if(regexp_matches(run, '^\pL'), upper(run[1]) || run[2:], run)
        FOR run IN mart_name.replace('mart_', '').replace('_', ' ').regexp_extract_all('\pL+|\PL+')
    ], ''), '') AS display_name,
    count(*) OVER (PARTITION BY mart_name) > 1 AS name_clash, code_columns, row_count
FROM marts
