SELECT * EXCLUDE (action) FROM {{merged_log}}
