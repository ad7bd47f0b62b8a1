SELECT (SELECT count(*) FROM dataset_details) AS total_datasets,
    count(DISTINCT table_name) AS processed_datasets
FROM source_columns
WHERE table_schema = 'public' AND table_name LIKE 'hlth_%'
