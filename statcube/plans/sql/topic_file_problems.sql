SELECT line_no, group_name,
    CASE
        WHEN group_name IS NULL THEN 'no_name'
        WHEN regexp_full_match(dataset_count, '[0-9]+') IS NOT TRUE THEN 'bad_count'
        WHEN ({{trimmed replace(dataset_ids, ',', '')}} <> '') IS NOT TRUE THEN 'no_ids'
        ELSE 'superseded'
    END AS problem
FROM topic_groups ANTI JOIN {{topics}} USING (line_no)
