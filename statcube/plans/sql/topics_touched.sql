WITH listed AS (
    SELECT *, count(*) OVER (PARTITION BY group_name) AS listed_count
    FROM (SELECT DISTINCT * FROM {{listings}})
)
SELECT run_id, group_name, count(*) AS touched_count,
    string_agg(id, ',' ORDER BY id) AS touched_ids, listed_count
FROM listed
JOIN (SELECT DISTINCT run_id, dataset_id FROM cube_files WHERE body IS NOT NULL) ON dataset_id = id
GROUP BY ALL
