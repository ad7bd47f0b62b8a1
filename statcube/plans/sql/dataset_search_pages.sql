SELECT line_no, dataset_id, label,
    if(length(update_data_date) >= 10, update_data_date[:10], '') AS last_updated,
    {{processed dataset_id}} AS processed,
    {{pages 20}}
FROM dataset_details
WHERE label ILIKE '%care%' OR dataset_id ILIKE '%care%'
