SELECT line_no, column_name, field = '' AS fails_untrimmed
FROM (UNPIVOT dataset_details ON COLUMNS(* EXCLUDE (line_no)) INTO NAME column_name VALUE field)
WHERE {{trimmed field}} = ''
