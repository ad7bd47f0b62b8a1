SELECT run_id, count(*) AS downloads, count(body) AS sized, count(*) - count(body) AS failed,
    coalesce(sum(strlen(body)), 0)::BIGINT AS total_bytes, total_bytes / 1048576 AS total_mb,
    max(strlen(body)) AS largest_bytes
FROM cube_files
GROUP BY run_id
