WITH cells AS (
    SELECT source_dataset_id, [{{keys}}] AS codes, max(value) FILTER (isfinite(value)) AS value
    FROM {{newest_loads}} GROUP BY ALL
), parts AS (
    SELECT *, codes[place] AS code
    FROM (SELECT *, unnest(range(1, 9)) AS place FROM cells) WHERE code IS NOT NULL
), axes AS (
    SELECT source_dataset_id, place, list(DISTINCT code ORDER BY code) AS members,
        ['freq', 'unit', 'sex', 'age', 'cause', 'care_type', 'geo', 'time'][place] AS stem,
        row_number() OVER (PARTITION BY source_dataset_id ORDER BY place) AS axis_no
    FROM parts GROUP BY source_dataset_id, place
), cubes AS (
    SELECT source_dataset_id, string_agg(stem, '|' ORDER BY place) AS dimensions,
        list(len(members) ORDER BY place) AS lengths
    FROM axes GROUP BY ALL
)
SELECT source_dataset_id,
    sum(
        (list_position(members, code) - 1)
        * list_reduce(list_append(lengths[axis_no + 1:], 1), lambda a, b: a * b)
    )::BIGINT AS cell_index,
    dimensions, array_to_string(lengths, '|') AS sizes, value
FROM parts JOIN axes USING (source_dataset_id, place) JOIN cubes USING (source_dataset_id)
GROUP BY source_dataset_id, codes, value, dimensions, lengths
HAVING count(*) = len(lengths)
