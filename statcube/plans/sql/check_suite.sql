WITH results (model, column_name, test_name, failures) AS (
    SELECT 'dataset_details', 'dataset_id', 'not_null', count(*) - count(dataset_id)
    FROM dataset_details
    UNION ALL
    SELECT 'dataset_details', 'dataset_id', 'unique', count(*)
    FROM (SELECT 1 FROM dataset_details GROUP BY dataset_id HAVING count(dataset_id) > 1)
    UNION ALL
    SELECT 'dataset_details', 'update_data_date', 'is_instant',
        count(update_data_date) - count({{instant update_data_date}})
    FROM dataset_details
    UNION ALL
    SELECT 'topic_groups', 'group_name', 'not_null', count(*) - count(group_name)
    FROM topic_groups WHERE dataset_ids <> ''
    UNION ALL
    SELECT 'topic_groups', 'group_name', 'unique', count(*)
    FROM (SELECT 1 FROM topic_groups GROUP BY group_name HAVING count(group_name) > 1)
    UNION ALL
    SELECT 'processed_log', 'dataset_id', 'unique', count(*)
    FROM (SELECT 1 FROM processed_log GROUP BY dataset_id HAVING count(dataset_id) > 1)
    UNION ALL
    SELECT 'processed_log', 'source_data_updated_at', 'is_instant',
        count(source_data_updated_at) - count({{instant source_data_updated_at}})
    FROM processed_log
    UNION ALL
    SELECT 'processed_log', 'last_processed_at_utc', 'at_least_one',
        if(count(last_processed_at_utc) = 0, 1, 0)
    FROM processed_log
)
SELECT *,
    CASE
        WHEN failures > if(test_name = 'is_instant', 10, 0) THEN 'fail'
        WHEN failures > 0 THEN 'warn'
        ELSE 'pass'
    END AS status
FROM results
