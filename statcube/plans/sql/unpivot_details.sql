SELECT line_no, dataset_id,
    unnest(['created_date', 'update_data_date', 'update_structure_date', 'has_breakdown'])
        AS field_name,
    unnest([created_date, update_data_date, update_structure_date,
        contains(label, ' by ')::VARCHAR]) AS value
FROM dataset_details
