SELECT line_no, group_name,
    regexp_replace(
        regexp_replace(regexp_replace(lower(group_name), '[ -]+', '_', 'g'), '[^a-z0-9_]', '', 'g'),
        '^(\d)', '_\1'
    ) AS slug
FROM topic_groups
