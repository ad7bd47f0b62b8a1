SELECT DISTINCT group_name, line_no, dataset_id, label, {{processed dataset_id}} AS processed
FROM {{listings}} JOIN dataset_details ON dataset_id = id
