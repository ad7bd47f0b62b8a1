SELECT * FROM {{dimensions}}
