WITH datasets AS (
    SELECT lower(source_dataset_id) AS table_name, [
        stem FOR stem IN [
            if(count(freq_key) > 0, 'freq', NULL), if(count(unit_key) > 0, 'unit', NULL),
            if(count(sex_key) > 0, 'sex', NULL), if(count(age_key) > 0, 'age', NULL),
            if(count(cause_key) > 0, 'cause', NULL),
            if(count(care_type_key) > 0, 'care_type', NULL),
            if(count(geo_key) > 0, 'geo', NULL), if(count(time_key) > 0, 'time', NULL)
        ] IF stem IS NOT NULL
    ] AS stems
    FROM raw_observations GROUP BY source_dataset_id
), tables AS (
    SELECT table_name,
        flatten([
            [stem || '_key', stem || '_label'] FOR stem, place IN stems
            IF list_position(stems, stem) = place
        ]) || [
            'linear_index', 'value', 'status_code', 'status_label', 'source_dataset_id', 'loaded_at'
        ] AS names
    FROM (SELECT table_name, flatten(list(stems ORDER BY stems)) AS stems FROM datasets GROUP BY 1)
)
SELECT table_name, 'public' AS table_schema, list_position(names, name) AS ordinal_position,
    name AS column_name,
    CASE name WHEN 'linear_index' THEN 'bigint' WHEN 'value' THEN 'double'
              WHEN 'loaded_at' THEN 'timestamp_ntz' ELSE 'string' END AS data_type,
    if(name IN ('linear_index', 'source_dataset_id', 'loaded_at'), 'NO', 'YES') AS is_nullable
FROM (SELECT *, unnest(names) AS name FROM tables)
