SELECT group_name, array_to_string(ids, ',') AS dataset_ids, len(ids) AS listed_count,
    {{pages 50}}
FROM {{topics}}
WHERE group_name ILIKE '%re%'
