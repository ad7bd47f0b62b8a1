(
    SELECT * FROM (
        SELECT line_no, group_name, dataset_count,
            [{{trimmed piece}} FOR piece IN string_split(dataset_ids, ',')
                IF {{trimmed piece}} <> ''] AS ids
        FROM topic_groups
    )
    WHERE len(ids) > 0 AND group_name IS NOT NULL AND regexp_full_match(dataset_count, '[0-9]+')
)
