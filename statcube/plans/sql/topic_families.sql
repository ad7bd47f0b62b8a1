WITH RECURSIVE members AS (SELECT DISTINCT group_name, lower(id) AS id FROM {{listings}}),
reached AS (
    SELECT group_name, group_name AS other FROM members
    UNION
    SELECT reached.group_name, b.group_name
    FROM reached JOIN members a ON a.group_name = other JOIN members b USING (id)
)
SELECT reached.group_name, min(other) AS family, count(DISTINCT other) AS topic_count,
    count(DISTINCT id) AS dataset_count
FROM reached JOIN members ON members.group_name = other
GROUP BY ALL
