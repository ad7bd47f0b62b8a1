(SELECT * FROM {{counting_lines}} QUALIFY line_no = max(line_no) OVER (PARTITION BY group_name))
