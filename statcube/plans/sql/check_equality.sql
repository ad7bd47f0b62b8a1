SELECT source_dataset_id, if(min(age) = 1, 'newest', 'previous') AS side, {{keys}}, status_code,
    round(value, 4) AS value
FROM {{last_two_loads}}
GROUP BY ALL
HAVING min(age) = max(age)
