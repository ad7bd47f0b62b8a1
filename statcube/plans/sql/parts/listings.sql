(SELECT group_name, unnest(ids) AS id FROM {{topics}})
