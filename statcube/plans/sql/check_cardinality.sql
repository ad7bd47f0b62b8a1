WITH in_topics AS (
    SELECT {{trimmed piece}} AS id, count(*) AS n
    FROM (SELECT unnest(string_split(dataset_ids, ',')) AS piece FROM topic_groups) GROUP BY 1
), tracked AS (
    SELECT {{trimmed dataset_id}} AS id, count(*) AS n FROM dataset_details GROUP BY 1
)
SELECT id AS dataset_id, coalesce(in_topics.n, 0) AS topic_count,
    coalesce(tracked.n, 0) AS detail_count
FROM in_topics FULL JOIN tracked USING (id)
WHERE id <> '' AND topic_count <> detail_count
