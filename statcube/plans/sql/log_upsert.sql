SELECT * FROM {{merged_log}}
