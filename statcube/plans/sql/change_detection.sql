SELECT line_no, dataset_id,
    CASE
        WHEN stored.dataset_id IS NULL THEN 'NEW'
        WHEN coalesce(source_data_updated_at, '') = '' THEN 'MISSING_STORED_DATE'
        WHEN {{instant source_data_updated_at}} IS NULL THEN 'UNPARSABLE_STORED_DATE'
        WHEN {{instant update_data_date}} > {{instant source_data_updated_at}} THEN 'UPDATED'
        ELSE 'UP_TO_DATE'
    END AS decision,
    CASE decision
        WHEN 'NEW' THEN 'New dataset from RSS feed.'
        WHEN 'MISSING_STORED_DATE' THEN 'Reprocessing to capture source update date.'
        WHEN 'UNPARSABLE_STORED_DATE' THEN
            'Reprocessing due to unparsable stored source update date.'
        WHEN 'UPDATED' THEN
            'Source updated (New: ' || update_data_date
            || ', Old: ' || source_data_updated_at || ')'
    END AS remark
FROM dataset_details LEFT JOIN processed_log stored USING (dataset_id)
WHERE {{trimmed dataset_id}} <> '' AND {{instant update_data_date}} IS NOT NULL
