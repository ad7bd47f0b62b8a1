SELECT column_name,
    row_number() OVER (
        PARTITION BY column_name ORDER BY count(*) DESC, column_value NULLS LAST
    )::INT AS rank_no,
    column_value, count(*) AS row_count
FROM (SELECT {{keys}} FROM raw_observations WHERE value IS NOT NULL)
    UNPIVOT INCLUDE NULLS (column_value FOR column_name IN ({{keys}}))
GROUP BY column_name, column_value
QUALIFY rank_no <= 50
