coalesce(lower(@) IN (SELECT table_name FROM source_columns WHERE table_schema = 'public'), false)
